"""Small synthetic test corpora and pure-Python reference implementations of the text rules."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "  leading and   trailing  \n\n",
    "ÉCOLE école naïve no-break em space",
    "日本語のテキスト 🙂🙂 \U0001f9ec",
    "nul\x00inside \x00 \x1f unit",
    "<s> </s> <unk> <|endoftext|> <0x41> ▁marked▁▁word",
    "it's 12345 they'll\r\nwe've ;\r ----------------------",
]

# Column names that the operators use internally, plus some that require escaping.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_key",
        "_row",
        "_salt",
        "_pieces",
        "_key_hash",
        "row",
        "document",
        "host",
        "size",
        "rate",
    ),
    *(
        "copy",
        "pile",
        "record",
        "place",
        "count",
        "id",
        "first",
        "cuts",
        "a.b",
        "back`tick",
    ),
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    new_columns = {
        name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
    }
    return df.withColumns(new_columns | {"tags": F.create_map(F.lit("k"), F.lit(1))})


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows
    for row in rows:
        assert {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"mine"}
        assert row["tags"] == {"k": 1}


def generate_text(seed: object, num_words: int, vocabulary: int = 50_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWER))


def build_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def build_shingles(text: str | None, shingle_size: int = 5) -> frozenset:
    words = split_lowercase_words(text)
    return frozenset(
        build_ngrams(words, min(shingle_size, len(words))) if words else ()
    )


def meets_jaccard_threshold(
    a: frozenset, b: frozenset, threshold_pct: int = 80
) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)


def components_of(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
