"""Load pretrained tokenizer files. The files only need to exist on the submitting machine."""

from __future__ import annotations

import base64
import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "\u2581"


def read_tokenizer_file(path: str) -> bytes:
    """Read a file as bytes, resolving a relative path against ``TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def load_piece_scores(model_proto: bytes) -> dict[str, float]:
    """Map each SentencePiece text piece to its score, replacing space markers with spaces."""
    processor = SentencePieceProcessor(model_proto=model_proto)
    non_text_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    return {
        processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): processor.get_score(
            piece_id
        )
        for piece_id in range(processor.get_piece_size())
        if not any(check(piece_id) for check in non_text_checks)
    }


def load_byte_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, which has a base64 token and its rank on each line."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}
