"""Path resolution for tokenizer vocabulary files."""

import os
from pathlib import Path

from tillbook.errors import TillbookError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise TillbookError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(folder, name)
