from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightledger.llm import quality, queries
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    build_ngrams,
    add_conflicting_columns,
    split_words,
)


def brute_force_quality_metrics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = build_ngrams(words, 8)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_echo_words": sum(a == b for a, b in build_ngrams(words, 2)),
    }


def test_edge_case_metrics_match_brute_force(spark):
    phrase = generate_text("phrase", 8)
    texts = [
        *EDGE_CASE_TEXTS,
        phrase,
        phrase,
        f"{phrase} x\t{phrase}",
        f"{phrase} {phrase.upper()}",
    ]
    texts += [
        "a\na\r\na\n \n \n\na",
        "la " * 8,
        "la " * 9,
        "x" * 99_999,
        generate_text("long", 90_000, 4),
    ]
    for row in quality.measure(
        documents(spark, enumerate(texts), partitions=1)
    ).collect():
        assert {
            name: row[name] for name in quality.METRIC_COLUMNS
        } == brute_force_quality_metrics(row.text)


def test_sample_corpus_matches_brute_force_and_labels(spark, sample_dir, sample_texts):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    assert rows_by_id.keys() == sample_texts.keys()
    for doc_id, row in rows_by_id.items():
        expected = brute_force_quality_metrics(sample_texts[doc_id])
        assert all(
            row[name] == expected[name]
            for name in expected.keys() & row.asDict().keys()
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
    )
    label_matches = [
        rows_by_id[doc_id].kept == bool(label)
        for doc_id, label in labels
        if not rows_by_id[doc_id].base_failed
    ]
    assert np.mean(label_matches) >= 0.99


def test_host_is_blocked_only_after_many_failures(spark):
    good_text = generate_text("good", 20)
    host_counts = {"spam": (95, 5), "unlucky": (2, 1), None: (95, 5)}
    host_counts |= {f"fine{n}": (n, 100 - n) for n in range(12)}
    rows = [
        (1, text, host)
        for host, (n_bad, n_good) in host_counts.items()
        for text in ["###"] * n_bad + [good_text] * n_good
    ]
    evaluated_df = quality.apply_quality_rules(
        quality.measure(documents(spark, rows)), F.col("source")
    )
    kept_counts = dict(
        collect_sorted_tuples(
            evaluated_df.groupBy("source").agg(F.count_if("kept").alias("kept"))
        )
    )
    assert kept_counts == {
        host: n_good for host, (_, n_good) in host_counts.items()
    } | {"spam": 0}
    failure_rates = dict(
        collect_sorted_tuples(
            evaluated_df.select("source", "host_failure_rate").distinct()
        )
    )
    assert failure_rates["unlucky"] < 0.5 < 0.9 < failure_rates["spam"] < 0.95
    assert failure_rates[None] is None


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        zip(doc_counts.tolist(), failure_counts.tolist()), ["docs", "failures"]
    )
    assert quality.fit_beta_prior(hosts_df) == pytest.approx((0.2, 20), rel=0.1)


def test_filter_preserves_columns_duplicates_and_rows_at_threshold(spark):
    threshold_text = generate_text(1, 18) + " a#b c#d"
    rows = [
        (1, threshold_text),
        (1, threshold_text),
        (None, threshold_text),
        (2, threshold_text + "#"),
        (3, generate_text(3, 19)),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, (4, None), (5, "")]), "kept", "n_words"
    )
    filtered_df = quality.drop_low_quality(docs_df, F.lit("the only host"))
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "kept") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert_conflicting_columns_preserved(filtered_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert quality.drop_low_quality(documents(spark, []), F.col("source")).isEmpty()


def test_extracts_normalized_host_from_url(spark):
    urls = ["https://WWW.Example.org:8080/a?b", "no url", None]
    hosts = (
        spark.range(1)
        .select(*(quality.extract_url_host(F.lit(url)) for url in urls))
        .first()
    )
    assert list(hosts) == ["example.org", None, None]
