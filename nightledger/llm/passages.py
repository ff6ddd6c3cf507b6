"""Per-task steps of substring deduplication: fingerprinting passages and removing them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    to_struct_array,
    unpack_list_array,
)
from nightledger.llm.minhash import LshBanding
from nightledger.llm.words import LINE_BYTES, Spans, lowercase_ascii, iter_text_chunks

FINGERPRINT_SCHEMA = "doc_id BIGINT, key BIGINT, word BIGINT, is_band BOOLEAN"
PASSAGE_DETAILS_SCHEMA = (
    "runs ARRAY<STRUCT<word: BIGINT, key: BIGINT>>, paragraphs ARRAY<STRUCT<"
    "word: BIGINT, n_words: BIGINT, members: ARRAY<BIGINT>, signatures: ARRAY<BIGINT>>>"
)
TRIMMED_TEXT_SCHEMA = "n_removed_words BIGINT, removed_spans ARRAY<STRUCT<start: INT, length: INT>>, text STRING"

_POSITION_BITS = 31


@dataclass(frozen=True)
class PassageHasher:
    """Fingerprint windows of ``min_words`` words, and paragraphs by ``width``-word shingles."""

    min_words: int
    width: int
    banding: LshBanding

    def marks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield anchor hashes and paragraph LSH band keys, each with its starting word position.

        The output follows ``FINGERPRINT_SCHEMA``.
        """
        for batch in batches:
            for portion in iter_text_chunks(batch):
                words, starts, lengths = self._words_and_paragraphs(portion)
                anchors = self._anchors(words)
                bands = self.banding.keys(*words.shingles(self.width, starts, lengths))
                positions = np.concatenate(
                    [anchors, np.repeat(starts, self.banding.bands)]
                )
                rows = np.searchsorted(words.offsets, positions, side="right") - 1
                yield pa.record_batch(
                    {
                        "doc_id": portion["doc_id"].take(rows),
                        "key": np.append(
                            words.window_hashes(anchors, self._anchor_words), bands
                        ),
                        "word": positions - words.offsets[rows],
                        "is_band": np.arange(len(positions)) >= len(anchors),
                    }
                )

    def details(self, portion: pa.RecordBatch) -> dict[str, pa.Array]:
        """Hash the windows containing the given ``anchors``, and the ``collided`` paragraphs.

        The output follows ``PASSAGE_DETAILS_SCHEMA``.
        """
        words, starts, lengths = self._words_and_paragraphs(portion)

        def group_by_text(
            word_indices: np.ndarray, **fields: np.ndarray | pa.Array
        ) -> pa.Array:
            offsets = np.searchsorted(word_indices, words.offsets)
            positions = word_indices - np.repeat(words.offsets[:-1], np.diff(offsets))
            return to_list_array(offsets, to_struct_array(word=positions, **fields))

        anchor_cumsum = lengths_to_offsets(_flagged(words, portion["anchors"]))
        windows, _ = words.windows(self.min_words)
        windows = windows[
            anchor_cumsum[windows + self._anchors_per_run] > anchor_cumsum[windows]
        ]

        has_collision = _flagged(words, portion["collided"])[starts]
        starts = starts[has_collision]
        lengths = lengths[has_collision]
        shingle_sets = words.shingle_sets(self.width, starts, lengths)
        band_offsets = np.arange(len(starts) + 1) * self.banding.bands
        bands = to_list_array(band_offsets, self.banding.keys(*shingle_sets).ravel())
        members = to_list_array(*shingle_sets)
        return {
            "runs": group_by_text(
                windows, key=words.window_hashes(windows, self.min_words)
            ),
            "paragraphs": group_by_text(
                starts, n_words=lengths, members=members, signatures=bands
            ),
        }

    @property
    def _anchor_words(self) -> int:
        """Anchor length. Longer anchors give fewer chance matches, but more must be stored."""
        return max(self.min_words * 2 // 5, 1)

    @property
    def _anchors_per_run(self) -> int:
        return self.min_words - self._anchor_words + 1

    def _anchors(self, words: Spans) -> np.ndarray:
        """Return the start of the minimum-hash anchor in each ``min_words`` window (winnowing)."""
        positions = np.arange(max(len(words.starts) - self._anchor_words + 1, 0))
        minima = (
            words.window_hashes(positions, self._anchor_words) << _POSITION_BITS
            | positions
        )
        window_size = 1
        while step := min(window_size, self._anchors_per_run - window_size):
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        anchors = minima[words.windows(self.min_words)[0]] % 2**_POSITION_BITS
        return anchors[np.diff(anchors, prepend=-1) != 0]

    def _words_and_paragraphs(
        self, portion: pa.RecordBatch
    ) -> tuple[Spans, np.ndarray, np.ndarray]:
        """Return the words, and the start and length of each line of at least ``min_words``."""
        texts = lowercase_ascii(portion["text"])
        words = Spans(texts)
        lines = Spans(texts, LINE_BYTES)
        starts = np.searchsorted(words.starts, lines.starts)
        lengths = np.searchsorted(words.starts, lines.ends) - starts
        return (
            words,
            starts[lengths >= self.min_words],
            lengths[lengths >= self.min_words],
        )


def cut_texts(portion: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
    """Remove the word ranges in ``cuts`` from each text. Output follows ``TRIMMED_TEXT_SCHEMA``."""
    texts = portion["text"].to_pylist()
    cuts = portion["cuts"]
    spans = [[] for _ in texts]
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(cuts.is_valid()):
        starts, lengths = (field.to_numpy() for field in cuts[row].values.flatten())
        texts[row], spans[row], n_removed[row] = _remove_spans(
            texts[row], starts, lengths
        )
    span_type = pa.struct({"start": pa.int32(), "length": pa.int32()})
    return {
        "n_removed_words": n_removed,
        "removed_spans": pa.array(spans, pa.list_(span_type)),
        "text": pa.array(texts, pa.string(), mask=np.asarray(portion["is_null"])),
    }


def _flagged(words: Spans, positions: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words at the ``positions`` listed for each text."""
    offsets, values = unpack_list_array(positions)
    rows = lengths_to_run_ids(np.diff(offsets))
    mask = np.zeros(len(words.starts), bool)
    mask[(words.offsets[rows] + values)[values < words.counts[rows]]] = True
    return mask


def _remove_spans(
    text: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[bytes, list[tuple[int, int]], int]:
    """Return the remaining text, the removed character spans and the number of removed words.

    For a span in the middle of the text, keep the whitespace on the side with more line breaks.
    """
    words = Spans([text])
    removed = words.covered(starts, lengths)
    gap_starts = np.append(0, words.ends - 1)
    gap_ends = np.append(words.starts - 1, len(text))
    boundaries = [0]
    for first, end in np.flatnonzero(
        np.diff(removed, prepend=False, append=False)
    ).reshape(-1, 2):
        breaks_before, breaks_after = (
            text.count(b"\n", gap_starts[gap], gap_ends[gap]) for gap in (first, end)
        )
        if first == 0 or end == len(removed):
            boundaries += [gap_starts[first], gap_ends[end]]
        else:
            cut_offsets = gap_starts if breaks_after > breaks_before else gap_ends
            boundaries += [cut_offsets[first], cut_offsets[end]]
    parts = [text[start:end] for start, end in pairwise([*boundaries, len(text)])]
    offsets = lengths_to_offsets([len(part.decode()) for part in parts]).tolist()
    spans = [(offsets[i], offsets[i + 1] - offsets[i]) for i in range(1, len(parts), 2)]
    return b"".join(parts[::2]), spans, removed.sum()
