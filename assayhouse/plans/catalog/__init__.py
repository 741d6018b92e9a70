"""The dataset catalog: ownership, quality tags and lineage."""
