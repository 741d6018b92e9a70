"""Access governance: reviews, exceptions, leavers, and effective access through nested roles."""
