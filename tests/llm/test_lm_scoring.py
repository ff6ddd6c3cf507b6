import math
import struct
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightledger.llm import queries
from nightledger.llm.lattice import Lattice, PieceTrie
from nightledger.llm.lm_scoring import PieceModel, score_documents
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    add_conflicting_columns,
)

MODEL = PieceModel.from_file(queries.SENTENCEPIECE_MODEL_FILE)
END = ""


def enumerate_segmentations(word: bytes, pieces) -> list[list[bytes]]:
    prefixes = [word[:n] for n in range(1, len(word) + 1) if word[:n] in pieces]
    segmentations = [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], pieces)
    ]
    return segmentations if word else [[]]


def compute_expected_baseline_scores(rows, is_held_out) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_lowercase_words(text), END]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                )
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def test_forward_backward_matches_sum_over_all_segmentations():
    piece_probs = {
        b" ": 0.2,
        b"a": 0.2,
        b"b": 0.1,
        b" a": 0.1,
        b"ab": 0.2,
        b"aa": 0.15,
        b"bab": 0.05,
    }
    word_counts = {b"ab": 3, b"aaaabab": 1, b"b": 2, b"abababab": 5}
    lattice = Lattice(
        list(word_counts),
        PieceTrie(list(piece_probs)),
        np.log(list(piece_probs.values())),
    )
    marginals = []
    expected_counts = dict.fromkeys(piece_probs, 0.0)
    for word, count in word_counts.items():
        paths = [
            (p, math.prod(map(piece_probs.get, p)))
            for p in enumerate_segmentations(b" " + word, piece_probs)
        ]
        marginals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            for piece in path:
                expected_counts[piece] += count * weight / marginals[-1]
    assert lattice.log_marginals() == pytest.approx(np.log(marginals))
    assert lattice.expected_counts(list(word_counts.values())) == pytest.approx(
        list(expected_counts.values())
    )


@pytest.mark.parametrize("frequent_words", [60, 10**6])
def test_edge_case_scores_match_brute_force_without_em_training(spark, frequent_words):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 30, 200) for n in range(9)),
        generate_text("long", 60_000, 50),
    ]
    rows = [
        (None, "no id"),
        *enumerate([*texts, "ab" * 30]),
        (99, "twice"),
        (99, "twice"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "score", "held_out")
    actual = collect_sorted_tuples(
        score_documents(docs_df, MODEL, F.col("doc_id") % 3 == 1, 0, frequent_words)
    )

    def is_held_out(doc_id) -> bool:
        return doc_id is not None and doc_id % 3 == 1

    assert [row[:-1] for row in actual] == compute_expected_baseline_scores(
        rows, is_held_out
    )
    end_prob = (sum(not is_held_out(doc_id) for doc_id, _ in rows) + 0.5) / (
        actual[0][4] + 1
    )
    piece_probs = dict(zip(MODEL.pieces, np.exp(MODEL.log_weights) * (1 - end_prob)))

    @cache
    def marginal(word: bytes) -> float:
        split_probs = (
            piece_probs.get(word[:n], 0) * marginal(word[n:])
            for n in range(1, len(word) + 1)
        )
        return sum(split_probs) if word else 1.0

    expected_scores = [
        sum(math.log10(marginal(f" {w}".encode())) for w in split_lowercase_words(t))
        for _, t in rows
    ]
    assert [row[-1] - math.log10(end_prob) for row in actual] == pytest.approx(
        expected_scores
    )


def build_unigram_model_proto(piece_probs: dict[str, float]) -> bytes:
    """Serialize a SentencePiece model protobuf containing only the given pieces and `<unk>`."""

    def encode_piece(piece: str, score: float, kind: int) -> bytes:
        piece_bytes = piece.encode()
        fields = struct.pack(
            f"<BB{len(piece_bytes)}sBfBB",
            0x0A,
            len(piece_bytes),
            piece_bytes,
            0x15,
            score,
            0x18,
            kind,
        )
        return bytes([0x0A, len(fields)]) + fields

    encoded_pieces = (
        encode_piece(piece, math.log(prob), kind=1)
        for piece, prob in piece_probs.items()
    )
    return encode_piece("<unk>", 0.0, kind=2) + b"".join(encoded_pieces)


def test_unigram_model_preserves_piece_probability_ratios(tmp_path):
    # This is a synthetic test vocabulary.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model_proto(
            {"▁": 0.3, "a": 0.25, "b": 0.05, "▁a": 0.15, "ab": 0.25}
        )
    )
    model = PieceModel.from_file(str(path))
    piece_probs = dict(zip(model.pieces, np.exp(model.log_weights)))
    assert sum(piece_probs.values()) == pytest.approx(1)

    scale = piece_probs[b" "] / 0.3
    assert piece_probs[b"z"] == pytest.approx(0.05 * scale)
    expected_marginal = (
        0.3 * 0.25 * 0.05 * scale**3 + (0.15 * 0.05 + 0.3 * 0.25) * scale**2
    )
    lattice = Lattice([b"ab"], PieceTrie(model.pieces), model.log_weights)
    assert lattice.log_marginals() == pytest.approx([math.log(expected_marginal)])


def test_very_long_word_does_not_underflow():
    lattice = Lattice([b"q\xff" * 3000], PieceTrie(MODEL.pieces), MODEL.log_weights)
    assert -np.inf < lattice.log_marginals()[0] < -10_000


def test_training_improves_held_out_log_likelihood(spark, sample_dir, sample_texts):
    actual = collect_sorted_tuples(queries.language_model_scores(spark, sample_dir))
    rows = sorted(sample_texts.items())
    expected = compute_expected_baseline_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert [row[:-1] for row in actual] == expected
    held_out_rows = [row for row in actual if row[1]]
    words = [
        word.encode()
        for row in held_out_rows
        for word in split_lowercase_words(sample_texts[row[0]])
    ]
    untrained_log_prob = (
        Lattice(words, PieceTrie(MODEL.pieces), MODEL.log_weights).log_marginals().sum()
    )
    assert (
        0.8 * untrained_log_prob / math.log(10)
        < sum(row[-1] for row in held_out_rows)
        < 0
    )


def test_held_out_texts_do_not_leak_into_training(spark):
    def score_training_doc(held_out_text: str) -> float:
        docs_df = documents(
            spark, [(1, "the cat sat"), (2, held_out_text)], partitions=1
        )
        return collect_sorted_tuples(
            score_documents(docs_df, MODEL, F.col("doc_id") == 2, em_steps=1)
        )[0][-1]

    assert score_training_doc("the cat " * 5000) == pytest.approx(
        score_training_doc(""), rel=1e-12
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(
        documents(spark, []), MODEL, F.lit(False), em_steps=1
    ).isEmpty()
