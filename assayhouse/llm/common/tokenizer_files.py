"""Locate and read tokenizer vocabulary files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, or ``default_name`` under ``TOKENIZER_DIR`` if no path is given.

    Only the driver reads the file; executors receive its contents.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"pass the path of a tokenizer, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {default_name}"
        )
    return Path(
        path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()
