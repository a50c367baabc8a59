"""Where the public tokenizer files lie."""

from __future__ import annotations

import os


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names.

    Every executor must hold the file under the same path.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
