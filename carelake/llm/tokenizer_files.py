"""Path resolution for the vocabulary files used by the built-in jobs."""

import os
from pathlib import Path

RANK_FILE = "byte_bpe_50k.tiktoken"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of `filename` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
