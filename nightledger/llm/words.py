"""Vectorized extraction and hashing of words, lines and word shingles for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.arrays import (
    count_unique,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)

WHITESPACE_BYTES = b" \t\n\v\f\r"

# Lookup tables that mark which of the 256 byte values belong to a span.
WORD_BYTES = bytes(byte not in WHITESPACE_BYTES for byte in range(256))
LINE_BYTES = bytes(byte != ord("\n") for byte in range(256))
TERM_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_text_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` bytes of ``text``, never splitting a text.

    Workers are reused across tasks, so memory freed by earlier batches is released first.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
    for start, end in pairwise(find_run_offsets(byte_offsets // chunk_bytes)):
        yield batch.slice(start, end - start)


def lowercase_ascii(texts: pa.Array) -> list[bytes]:
    """Lowercase only the ASCII letters A-Z in UTF-8 texts."""
    return [text.lower() for text in texts.to_pylist()]


class Spans:
    """Maximal runs of the bytes marked in ``byte_table`` within UTF-8 texts (words by default).

    Span ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[text_starts[t]]`` and
    contains spans ``offsets[t]`` to ``offsets[t + 1] - 1``.
    """

    def __init__(self, texts: Sequence[bytes], byte_table: bytes = WORD_BYTES):
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        in_span = np.frombuffer(self.data.translate(byte_table), bool)
        self._edges = np.flatnonzero(in_span[1:] != in_span[:-1]) + 1
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def values(self) -> pa.BinaryArray:
        """Return the bytes of each span."""
        boundaries = np.append(self._edges, len(self.data)).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        spans_and_gaps = pa.Array.from_buffers(pa.binary(), len(self._edges), buffers)
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span, computed eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return splitmix64(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
            )

        lengths = self.ends - self.starts
        hash_sums = hash_chunks(self.starts, self.ends)
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, extra_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hash_sums,
            span_ids,
            splitmix64(
                hash_chunks(self.starts[span_ids] + byte_offsets, self.ends[span_ids])
                + byte_offsets
            ),
        )
        return splitmix64(hash_sums + lengths)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``width``-span window in a text, and window counts per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def window_hashes(
        self, first_spans: np.ndarray, widths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each window, in constant time regardless of width."""
        prefix_sums, inverse_powers = self._polynomial
        return splitmix64(
            (prefix_sums[first_spans + widths] - prefix_sums[first_spans])
            * inverse_powers[first_spans]
        )

    def covered(self, first_spans: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return a mask of the spans covered by at least one of the given windows."""
        size = len(self.starts) + 1
        deltas = np.bincount(first_spans, minlength=size) - np.bincount(
            first_spans + widths, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def shingles(
        self, width: int, first_spans: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle offsets and hashes per span range; a short range yields one shingle."""
        counts = np.maximum(lengths - width + 1, lengths > 0)
        widths = np.repeat(np.minimum(lengths, width), counts)
        return lengths_to_offsets(counts), self.window_hashes(
            concat_ranges(first_spans, counts), widths
        )

    def shingle_sets(
        self, width: int, first_spans: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingles``, but with each range's hashes deduplicated and sorted ascending."""
        offsets, hashes = self.shingles(width, first_spans, lengths)
        sets = [
            count_unique(hashes[start:end])[0]
            for start, end in pairwise(offsets.tolist())
        ]
        return lengths_to_offsets([len(members) for members in sets]), np.concatenate(
            [hashes[:0], *sets]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.starts), base, np.uint64)).view(np.int64)

        return lengths_to_offsets(
            self.hashes * compute_powers(_HASH_BASE)
        ), compute_powers(pow(_HASH_BASE, -1, 2**64))
