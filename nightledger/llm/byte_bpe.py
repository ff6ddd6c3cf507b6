"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import to_list_array, lengths_to_offsets
from nightledger.llm.columns import (
    broadcast_per_worker,
    to_utf8_bytes,
    with_computed_columns,
)
from nightledger.llm.vocabularies import load_byte_ranks, read_tokenizer_file

# The published GPT-2 pre-tokenization pattern; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SECTION_CHARS = 2**15

_BLANK = r"\p{White_Space}"
_NOT_BLANK = r"\P{White_Space}"


def encode(
    docs_df: DataFrame,
    ranks_path: str,
    verify: bool = False,
    section_chars: int = SECTION_CHARS,
) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text`` without special tokens.

    With ``verify``, also add ``round_trips``: whether decoding the ids reproduces the text's bytes.
    Long texts are encoded in sections of about ``section_chars``, which does not affect the ids.
    Null or empty text yields no ids. There is no shuffle: all rows are kept, including duplicates,
    and empty input gives empty output.
    """
    rank_file = read_tokenizer_file(ranks_path)
    get_codec = broadcast_per_worker(
        docs_df.sparkSession, ByteBpeCodec, rank_file, section_chars
    )

    def encode_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = batch["text"].to_pylist()
        encoded = [get_codec().encode(text.decode()) for text in texts]
        offsets = lengths_to_offsets([len(ids) for ids in encoded])
        columns = {"token_ids": to_list_array(offsets, np.concatenate(encoded))}
        if verify:
            round_trips = [
                get_codec().decode(ids) == text for ids, text in zip(encoded, texts)
            ]
            columns["round_trips"] = pa.array(round_trips)
        return columns

    schema = "token_ids ARRAY<INT>" + ", round_trips BOOLEAN" * verify
    return with_computed_columns(docs_df, encode_batch, schema, to_utf8_bytes())


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``token_ids``, which may end mid-character.

    The result is null if the array is null, or contains a null or an id not in the rank file.
    """
    get_codec = broadcast_per_worker(
        df.sparkSession, ByteBpeCodec, read_tokenizer_file(ranks_path)
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded = [
            (
                None
                if ids is None or ids.null_count
                else get_codec().decode(ids.to_numpy())
            )
            for ids in (entry.values if entry.is_valid else None for entry in id_lists)
        ]
        return pa.array(decoded, pa.binary())

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "BINARY")("token_ids"))


class ByteBpeCodec:
    """Produces tiktoken's ids for text of any length by splitting only at pre-token boundaries."""

    def __init__(self, rank_file: bytes, section_chars: int = SECTION_CHARS):
        self._ranks = load_byte_ranks(rank_file)
        self._by_pattern = self._encoding(SPLIT_PATTERN)
        self._section_chars = section_chars
        self._word_end = regex.compile(f"{_NOT_BLANK}(?={_BLANK})")
        self._long_blank = regex.compile(
            f"(?<!{_BLANK})({_BLANK}{{{section_chars},}})(?!{_NOT_BLANK})"
        )

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self._section_chars:
            return _encode_ids(self._by_pattern, text)
        encoded = []
        for index, part in enumerate(self._long_blank.split(text)):
            if index % 2:
                encoded.append(_encode_ids(self._as_one_match, part))
            else:
                encoded += [
                    _encode_ids(self._by_pattern, section)
                    for section in self._sections(part)
                ]
        return np.concatenate(encoded)

    def decode(self, ids: np.ndarray) -> bytes | None:
        try:
            return self._by_pattern.decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None

    def _sections(self, text: str) -> Iterator[str]:
        """Split at word ends, which is safe as no pre-token runs from a word into whitespace."""
        start = 0
        while boundary := self._word_end.search(text, start + self._section_chars):
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    @cached_property
    def _as_one_match(self) -> tiktoken.Encoding:
        """Encoding for long whitespace runs, where the GPT-2 lookahead overflows the stack."""
        return self._encoding(r"\s+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _encode_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
