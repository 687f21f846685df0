"""Tokenizer file loading. Files are read on the driver and shipped to executors with the tasks."""

from __future__ import annotations

import os
from pathlib import Path

from quoteloom.errors import MissingInputError


def read_vocabulary(filename: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), filename)
    if not path.is_file():
        raise MissingInputError(
            f"no tokenizer at {path}: give its full path or set TOKENIZER_DIR"
        )
    return path.read_bytes()
