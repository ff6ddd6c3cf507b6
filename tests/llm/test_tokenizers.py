import hashlib

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from nightledger.llm import byte_bpe, queries
from nightledger.llm.token_counts import TokenCounter, count_merges, count_tokens
from nightledger.llm.vocabularies import load_byte_ranks, read_tokenizer_file
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)

MODEL, RANKS = map(
    read_tokenizer_file, (queries.SENTENCEPIECE_MODEL_FILE, queries.BPE_RANKS_FILE)
)
SENTENCEPIECE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL)
TIKTOKEN = tiktoken.Encoding(
    "test",
    pat_str=byte_bpe.SPLIT_PATTERN,
    mergeable_ranks=load_byte_ranks(RANKS),
    special_tokens={},
)
COUNTER = TokenCounter(MODEL)
SHORT_SECTIONS = byte_bpe.ByteBpeCodec(RANKS, section_chars=2)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text("long", 200_000),
    "a" * 50_001,
    " " * 70_000 + "x",
    "梦" * 40_000,
]
ROWS = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
FRAGMENT_STRATEGY = st.sampled_from(
    [*" \n\r\t\xa0\x1f 'sthe.,-1é▁梦🙂", "  ", "ing", "'ll", "<s>"]
)
TEXT_STRATEGY = st.lists(
    FRAGMENT_STRATEGY | st.characters(codec="utf-8"), max_size=60
).map("".join)


def sha256(data: str) -> str:
    return hashlib.sha256(data.encode()).hexdigest()


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=3))
def test_token_counts_match_sentencepiece_on_arbitrary_text(texts):
    counts = COUNTER.count([text.encode() for text in texts])
    assert counts.tolist() == [
        len(SENTENCEPIECE_PROCESSOR.encode(text)) for text in texts
    ]


def test_leftmost_pair_merges_first_on_rank_tie():
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("baaa", {"aa": 0, "ba": 1}) == 1


def test_edge_case_token_counts_match_sentencepiece(spark):
    docs_df = add_conflicting_columns(documents(spark, ROWS), "n_tokens")
    rows = count_tokens(docs_df, queries.SENTENCEPIECE_MODEL_FILE).collect()
    assert len(rows) == len(ROWS)
    assert [row.n_tokens for row in rows] == [
        len(SENTENCEPIECE_PROCESSOR.encode(row.text or "")) for row in rows
    ]
    assert_conflicting_columns_preserved(rows)


def test_sample_corpus_token_counts_match_sentencepiece(
    spark, sample_dir, sample_texts
):
    counts = {
        doc_id: len(SENTENCEPIECE_PROCESSOR.encode(text))
        for doc_id, text in sample_texts.items()
    }
    assert collect_sorted_tuples(
        queries.document_token_counts(spark, sample_dir)
    ) == sorted(
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id, text in sample_texts.items()
    )


@settings(max_examples=400, deadline=None, database=None)
@given(TEXT_STRATEGY)
def test_chunked_encoding_matches_tiktoken(text):
    assert SHORT_SECTIONS.encode(text).tolist() == TIKTOKEN.encode_ordinary(text)


def test_encodes_whitespace_run_too_long_for_tiktoken():
    text = "a" + "\n" * 2_000_000 + " b"
    token_ids = byte_bpe.ByteBpeCodec(RANKS).encode(text).tolist()
    assert TIKTOKEN.decode(token_ids) == text
    assert len(token_ids) == 1_000_002


def test_edge_case_rows_round_trip(spark):
    docs_df = add_conflicting_columns(documents(spark, ROWS), "token_ids", "decoded")
    rows = byte_bpe.decode(
        byte_bpe.encode(docs_df, queries.BPE_RANKS_FILE), queries.BPE_RANKS_FILE
    ).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        assert row.token_ids == TIKTOKEN.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert_conflicting_columns_preserved(rows)


def test_decode_returns_raw_bytes_or_null(spark):
    partial_utf8_token = TIKTOKEN.encode_single_token(b"\xc3")
    token_id_lists = [[partial_utf8_token], [], None, [1, None], [-1], [50_256]]
    tokens_df = spark.createDataFrame(
        enumerate(token_id_lists), "n INT, token_ids ARRAY<INT>"
    )
    decoded = collect_sorted_tuples(
        byte_bpe.decode(tokens_df, queries.BPE_RANKS_FILE), "n", "decoded"
    )
    assert [value for _, value in decoded] == [b"\xc3", b"", None, None, None, None]


def test_sample_corpus_digests_match_tiktoken_without_shuffle(
    spark, sample_dir, sample_texts
):
    token_ids = {
        doc_id: TIKTOKEN.encode_ordinary(text) for doc_id, text in sample_texts.items()
    }
    digests_df = queries.byte_bpe_round_trip(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(digests_df)
    assert collect_sorted_tuples(digests_df) == sorted(
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(" ".join(map(str, token_ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in sample_texts.items()
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = count_tokens(documents(spark, []), queries.SENTENCEPIECE_MODEL_FILE)
    assert byte_bpe.decode(
        byte_bpe.encode(docs_df, queries.BPE_RANKS_FILE), queries.BPE_RANKS_FILE
    ).isEmpty()
