from pyspark.sql import functions as F

import corpus_pipeline
from nightledger.llm import byte_bpe, queries
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_text("original", 300)
    passage = generate_text("passage", 60)
    unique_text = generate_text("own", 100)
    texts = {
        1: f"{original} {passage}",
        2: f"{apply_random_edits(original, 0, 2)} {passage}",
        3: f"{passage} {unique_text}",
        4: "buy now " * 50,
        5: None,
    }
    rows = [
        *((doc_id, text, "web") for doc_id, text in texts.items()),
        (1, texts[1], "web"),
    ]
    rows += [(n, generate_text(n, 100), None) for n in range(100, 200)]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    result_df = byte_bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)), queries.BPE_RANKS_FILE
    )
    assert collect_sorted_tuples(
        result_df.where("source = 'web'"), "doc_id", "decoded", "n_chars"
    ) == [
        *[(1, texts[1].encode(), len(texts[1]))] * 3,
        *[(3, unique_text.encode(), len(unique_text))] * 3,
    ]
    assert result_df.where("NOT round_trips").isEmpty()
    assert 80 < result_df.where("source IS NULL").count() < 100


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text("long", 50_000)]),
        *[(None, generate_text(0, 30))] * 2,
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    docs_df = add_conflicting_columns(docs_df)
    for stage_name, apply_stage in corpus_pipeline.STAGES:
        result_df = apply_stage(spark, docs_df, "")
        assert_conflicting_columns_preserved(result_df.collect())
        assert (
            result_df.dtypes == docs_df.dtypes
            or stage_name == corpus_pipeline.STAGES[-1][0]
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
