"""Locate and read tokenizer files for broadcast to the executors."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Capped because vocabularies are broadcast. The largest public ones are a few tens of megabytes.
MAX_VOCABULARY_BYTES = 128 * 2**20


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(directory, name)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file as bytes. The file only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return Path(path).read_bytes()
