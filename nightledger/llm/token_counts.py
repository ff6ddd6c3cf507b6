"""Count tokens under a SentencePiece BPE model without materializing token IDs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from nightledger.llm.arrays import lengths_to_offsets, sum_runs
from nightledger.llm.columns import (
    broadcast_per_worker,
    to_utf8_bytes,
    with_computed_columns,
)
from nightledger.llm.vocabularies import (
    SPACE_MARK,
    load_piece_scores,
    read_tokenizer_file,
)

_SEGMENT_CACHE_SIZE = 2**19
_MAX_CACHED_SEGMENT_LENGTH = 64


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the model would produce for the full ``text``.

    The model must be BPE with byte fallback and no user-defined symbols. BOS and EOS tokens are not
    counted, and their literal strings are treated as ordinary text. Null or empty texts have 0
    tokens, long texts are never truncated, and ties between pairs are merged leftmost first.
    No shuffle is needed. All rows are preserved, including duplicates, and an empty input produces
    an empty result.
    """
    model = read_tokenizer_file(model_path)
    _require_byte_fallback_bpe(model)
    get_counter = broadcast_per_worker(docs.sparkSession, TokenCounter, model)

    def count_chunk_tokens(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {"n_tokens": get_counter().count(chunk["text"].to_pylist())}

    return with_computed_columns(
        docs, count_chunk_tokens, "n_tokens BIGINT", to_utf8_bytes()
    )


def count_merges(symbols: str, ranks: Mapping[str, float]) -> int:
    """Count BPE merges, starting from characters and always merging the lowest-ranked pair.

    Symbols form a doubly linked list indexed by the position of their first character. The heap may
    contain stale pairs from before a merge; they no longer span two symbols and are skipped.
    """
    length, get_rank = len(symbols), ranks.get
    heap = [
        (rank, start, start + 2)
        for start in range(length - 1)
        if (rank := get_rank(symbols[start : start + 2])) is not None
    ]
    heapify(heap)
    next_pos = list(range(1, length + 2))
    prev_pos = list(range(-1, length))
    num_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if next_pos[middle] != end:
            continue
        next_pos[start], prev_pos[end], next_pos[middle] = end, start, length
        num_merges += 1
        if start and (rank := get_rank(symbols[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if (
            end < length
            and (rank := get_rank(symbols[start : next_pos[end]])) is not None
        ):
            heappush(heap, (rank, start, next_pos[end]))
    return num_merges


class TokenCounter:
    """Counts tokens segment by segment, with an LRU cache of segment counts.

    Text is split between characters whose adjoining bytes are never adjacent in a vocabulary piece.
    No merge can cross such a boundary, so the counts of the segments (mostly single words) sum to
    the count for the full text.
    """

    def __init__(self, model: bytes):
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._ranks = {
            piece: -score for piece, score in load_piece_scores(model).items()
        }
        self._remembered = lru_cache(_SEGMENT_CACHE_SIZE)(self._count_segment)
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece in map(str.encode, self._ranks):
            can_split[list(piece[:-1]), list(piece[1:])] = False
        self._cuts = can_split.ravel()

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        texts = [
            self._normalize(text).replace(SPACE_MARK.encode(), b" ") for text in texts
        ]
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(segment_offsets) - 1, buffers
        )
        encoded = segments.dictionary_encode()
        count_cached = self._remembered
        count_uncached = self._count_segment
        counts = [
            (
                count_cached(segment)
                if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH
                else count_uncached(segment)
            )
            for segment in encoded.dictionary.cast(pa.large_string()).to_numpy(
                zero_copy_only=False
            )
        ]
        segment_counts = np.array(counts, np.int64)[encoded.indices.to_numpy()]
        return sum_runs(segment_counts, np.searchsorted(segment_offsets, text_offsets))

    def _count_segment(self, segment: str) -> int:
        """Return initial symbols minus merges; out-of-vocabulary characters count once per byte."""
        ranks = self._ranks
        extra_fallback_bytes = sum(
            [len(char.encode()) - 1 for char in segment if char not in ranks]
        )
        return len(segment) + extra_fallback_bytes - count_merges(segment, ranks)


def _require_byte_fallback_bpe(model: bytes) -> None:
    processor = SentencePieceProcessor(model_proto=model)
    has_integer_scores = all(
        score.is_integer() for score in load_piece_scores(model).values()
    )
    if not (has_integer_scores and processor.is_byte(processor.piece_to_id("<0x00>"))):
        raise ValueError("token counts need a BPE model with byte fallback")
