from collections import defaultdict
from itertools import combinations

import numpy as np

from nightledger.llm import queries
from nightledger.llm.minhash import LshBanding
from nightledger.llm.substring_dedup import SubstringDedup
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    components_of,
    documents,
    apply_random_edits,
    split_lowercase_words,
    generate_text,
    build_ngrams,
    build_shingles,
    meets_jaccard_threshold,
    add_conflicting_columns,
    split_words,
)


def brute_force_dedup(texts: dict, min_words: int = 50) -> dict[int, list[str]]:
    """Return the words remaining in each document after deduplication."""
    removed_positions = defaultdict(set)
    first_doc_by_ngram = {}
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        for start, ngram in enumerate(
            build_ngrams(split_lowercase_words(text), min_words)
        ):
            if first_doc_by_ngram.setdefault(hash(ngram), doc_id) < doc_id:
                removed_positions[doc_id].update(range(start, start + min_words))
        end = 0
        for line in (text or "").split("\n"):
            start, end = end, end + len(split_words(line))
            if end - start >= min_words:
                paragraphs[doc_id, start, end] = build_shingles(line)

    spans_by_shingle = defaultdict(list)
    for span, shingles in paragraphs.items():
        for shingle in shingles:
            spans_by_shingle[shingle].append(span)
    candidate_pairs = {
        pair for spans in spans_by_shingle.values() for pair in combinations(spans, 2)
    }
    similar_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if meets_jaccard_threshold(paragraphs[a], paragraphs[b])
    ]
    for (doc_id, start, end), (representative_id, _, _) in components_of(
        paragraphs, similar_pairs
    ).items():
        if representative_id < doc_id:
            removed_positions[doc_id].update(range(start, end))
    return {
        doc_id: [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions[doc_id]
        ]
        for doc_id, text in texts.items()
    }


def assert_dedup_matches_brute_force(rows, texts: dict) -> None:
    expected_words = brute_force_dedup(texts)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert split_words(row.text) == expected_words[row.doc_id]
        assert row.n_removed_words == len(split_words(text)) - len(
            expected_words[row.doc_id]
        )
        for start, length in reversed(row.removed_spans):
            text = text[:start] + text[start + length :]
        assert row.text == text


def test_edge_case_passages_match_brute_force(spark, at_scale):
    passage = generate_text("passage", 50)
    paragraph = generate_text("paragraph", 90)
    long_text = generate_text("long", 40_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 70)}"
            for seed in range(1, 40)
        ),
        *(
            f"é {generate_text(seed, 9)}\n{apply_random_edits(paragraph, seed, seed % 3)}\nü"
            for seed in range(100, 160)
        ),
        *(
            f"{generate_text(seed, 60)} {generate_text('too short', 49)} {generate_text(-seed, 60)}"
            for seed in (200, 201)
        ),
        *(
            long_text,
            f"start {long_text.upper()} end",
            passage.replace(" ", "\n"),
            "la " * 300,
            "la " * 51,
        ),
        f"{generate_text('own', 60)}\n{generate_text('own', 60)}",
    ]
    texts = dict(enumerate(texts, start=-30))
    deduped_df = SubstringDedup(block_sets=8).remove_repeats(
        documents(spark, texts.items())
    )
    assert_dedup_matches_brute_force(deduped_df.collect(), texts)


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    rows = queries.repeated_passages(spark, sample_dir).collect()
    assert_dedup_matches_brute_force(rows, sample_texts)
    assert 0 < sum(row.n_removed_words > 0 for row in rows) < len(rows) / 2


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    passage = generate_text("passage", 80)
    unique_text = generate_text("own", 40)
    near_duplicate = passage.replace(passage.split()[40], "changed")
    rows = [
        (None, passage),
        (1, f"first {passage}"),
        (2, f"a\n{near_duplicate}\n\nb"),
        (3, passage),
    ]
    rows += [
        *[(4, f"c {passage} {unique_text}")] * 2,
        (4, "other text"),
        (5, None),
        (6, ""),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "removed_spans", "n_removed_words"
    )
    deduped_df = SubstringDedup().drop_repeats(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        *rows[:2],
        *((2, "a\n\nb"), (4, f"c {unique_text}"), (4, f"c {unique_text}")),
        *rows[-3:],
    ]
    assert_conflicting_columns_preserved(deduped_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert SubstringDedup().remove_repeats(documents(spark, [])).collect() == []


def test_tuned_lsh_banding_meets_target_recall_at_threshold():
    banding = LshBanding.tuned(0.8, 0.999)
    assert banding == LshBanding(bands=14, rows=4)
    unions = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (20_000, 100))

    def collision_rate(size: int) -> float:
        offsets = np.arange(len(unions) + 1) * size
        left_keys, right_keys = (
            banding.keys(offsets, sets.ravel())
            for sets in (unions[:, :size], unions[:, -size:])
        )
        return (left_keys == right_keys).any(axis=1).mean()

    assert collision_rate(size=90) >= 0.9985
    assert collision_rate(size=55) < 0.003
