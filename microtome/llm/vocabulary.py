"""Load public byte-level vocabularies in tiktoken's rank format."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Vocabularies are broadcast, so cap their size. The largest public ones are about a quarter of this.
_MAX_FILE_BYTES = 16 << 20


def read_ranks(path: str | None, default_name: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from ``path``, or from ``default_name`` in ``TOKENIZER_DIR``.

    The file only needs to exist on the machine that submits the job.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to find {default_name}"
        )
    vocab_path = (
        Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    )
    if vocab_path.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{vocab_path} is too large for a vocabulary")
    entries = (line.split() for line in vocab_path.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    ranks.pop(b"", None)
    if sum(len(token) == 1 for token in ranks) != 256:
        raise ValueError(
            f"{vocab_path} cannot spell every text: it lacks some single bytes"
        )
    return ranks
