from collections import Counter

import pytest

from nightledger.llm import mixing, queries
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def targets(spark, sizes: dict, weights, **options) -> dict:
    sizes_df = spark.createDataFrame(sizes.items(), "source STRING, size BIGINT")
    return dict(
        collect_sorted_tuples(
            mixing.compute_source_targets(sizes_df, weights, **options),
            "source",
            "target",
        )
    )


def test_excess_from_capped_sources_is_redistributed(spark):
    # In code point order the weights are Z 5, a 2, é 1, null 5. Z is capped first, then null.
    sizes = {None: 150, "é": 440, "a": 400, "Z": 10}
    actual = targets(spark, sizes, mixing.cycled_weights([5, 2, 1]))
    assert actual == pytest.approx({"Z": 30, None: 450, "a": 1040 / 3, "é": 520 / 3})


def test_mix_is_undersized_when_all_weighted_sources_are_capped(spark):
    weights = mixing.named_weights({"small": 1, "empty": 1, None: 1})
    actual = targets(
        spark, {"small": 10, "empty": 0, None: 1, "other": 1000}, weights, max_rate=2
    )
    assert actual == {"small": 20, "empty": 0, None: 2, "other": 0}


def test_downsamples_large_source_and_upsamples_rare_source(spark, at_scale):
    rows = [(n, "one two", "rare" if n < 2000 else "hot") for n in range(10_000)]
    weights = mixing.named_weights({"rare": 1, "hot": 1})
    mixed_rows = collect_sorted_tuples(
        mixing.mix(documents(spark, rows), weights), "doc_id"
    )
    copy_counts = Counter(doc_id for (doc_id,) in mixed_rows)
    assert {copy_counts[n] for n in range(2000)} == {2, 3}
    assert {copy_counts[n] for n in range(2000, 10_000)} == {0, 1}
    assert sum(copy_counts[n] for n in range(2000)) == pytest.approx(5000, rel=0.03)
    assert len(mixed_rows) == pytest.approx(10_000, rel=0.03)
    assert (
        collect_sorted_tuples(
            mixing.mix(documents(spark, rows[::-1], 7), weights), "doc_id"
        )
        == mixed_rows
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x", "a"),
        (3, "x", "a"),
        (None, "x", None),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, (4, generate_text(4, 100_000), "unwanted")])
    )
    mixed_df = mixing.mix(docs_df, mixing.named_weights({"unwanted": 0}, others=1))
    assert mixed_df.columns == docs_df.columns
    assert Counter(
        collect_sorted_tuples(mixed_df, "doc_id", "text", "source")
    ) == Counter(rows * 3)
    assert_conflicting_columns_preserved(mixed_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix(documents(spark, []), mixing.cycled_weights([1])).isEmpty()


def test_sample_corpus_mix_is_within_tolerance_of_targets(
    spark, sample_dir, sample_texts
):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas().set_index("doc_id")
    assert mix_pdf["size"].to_dict() == {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    assert (mix_pdf["taken"] <= 3 * mix_pdf["size"]).all()
    assert mix_pdf.groupby("source")["target"].first().sum() == pytest.approx(
        mix_pdf["size"].sum()
    )
    for _, source_pdf in mix_pdf.groupby("source"):
        max_stddev = (source_pdf["size"] ** 2).sum() ** 0.5 / 2
        assert (
            abs(source_pdf["taken"].sum() - source_pdf["target"].iloc[0])
            < 4 * max_stddev
        )
