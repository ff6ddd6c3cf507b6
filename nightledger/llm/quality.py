"""Document quality filters, and blocking of hosts with high failure rates.

The rules follow Rae et al., "Scaling Language Models" (2021), appendix A. Each host's failure rate
is shrunk towards the corpus mean using a beta prior fitted to all hosts, so a few bad pages are
not enough to block a host.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    count_unique,
    find_matches,
    lengths_to_run_ids,
    sum_runs,
    splitmix64,
)
from nightledger.llm.columns import (
    to_utf8_bytes,
    with_computed_columns,
    left_join_null_safe,
)
from nightledger.llm.words import WHITESPACE_BYTES, LINE_BYTES, Spans
from nightledger.runtime import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_MIN_PRIOR_STRENGTH = 4.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality metrics and for a host's smoothed failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_echo_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    word_length: tuple[float, float] = (3, 12)
    max_host_failure_rate: float = 0.6

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the metric columns."""
        n_words, (min_length, max_length) = F.col("n_words"), self.word_length

        def exceeds_percent(
            numerator: str, percent: int, denominator: str = "n_words"
        ) -> Column:
            return 100 * F.col(numerator) > percent * F.col(denominator)

        return {
            "too_short": n_words < self.min_words,
            "repeated_phrases": exceeds_percent(
                "n_repeat_words", self.max_repeat_percent
            ),
            "echoed_words": exceeds_percent("n_echo_words", self.max_echo_percent),
            "symbols": exceeds_percent("n_symbols", self.max_symbol_percent),
            "repeated_lines": exceeds_percent(
                "n_dup_lines", self.max_dup_line_percent, "n_lines"
            ),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` for each full ``text``; all are 0 for a null or empty text.

    ``word_chars`` counts the code points in words and ``n_symbols`` the ``SYMBOLS``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text,
    and ``n_echo_words`` counts words equal to the preceding word.
    """
    schema = ", ".join(f"{name} BIGINT" for name in METRIC_COLUMNS)
    return with_computed_columns(docs, _compute_metrics, schema, to_utf8_bytes())


def apply_quality_rules(
    metrics: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``failed_rules``, ``host_failure_rate``, ``host_blocked`` and ``kept``.

    A document is kept if it passes every rule and its ``host`` is not blocked; a value exactly at
    a threshold passes. Host blocking does not apply to documents with a null host. All rows,
    including duplicates, are returned and count towards their host's failure rate. Empty input
    returns no rows. ``metrics`` is read twice.
    """
    failed_rules = [
        F.when(condition, name) for name, condition in rules.failures().items()
    ]
    checked = metrics.withColumn(
        "failed_rules", F.array_compact(F.array(*failed_rules))
    )
    passed = F.size("failed_rules") == 0
    outcomes = checked.select(host.alias("host"), (~passed).alias("failed"))
    host_status = evaluate_hosts(outcomes, rules.max_host_failure_rate)
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    joined = left_join_null_safe(checked, host_status, {"host": host})
    return joined.withColumns(
        {"host_blocked": is_blocked, "kept": passed & ~is_blocked}
    )


def drop_low_quality(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter ``docs`` to the rows that ``apply_quality_rules`` keeps, preserving the input schema.

    Metrics are computed twice, once for the host statistics, to avoid storing or shuffling texts.
    """
    packed = docs.select(F.struct("*").alias("document"), "text", host.alias("host"))
    evaluated = apply_quality_rules(measure(packed).drop("text"), F.col("host"), rules)
    return evaluated.where("kept").select("document.*")


def extract_url_host(url: Column) -> Column:
    """Return the URL's lowercased host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_hosts(outcomes: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return the posterior mean failure rate of each ``host`` and whether it is blocked.

    A host is blocked if its rate exceeds both the threshold and the corpus-wide rate, so a
    uniformly low-quality corpus still keeps its good documents.
    """
    host_counts = stage(
        outcomes.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").cast("double").alias("docs"),
            F.count_if("failed").alias("failures"),
        )
    )
    mean, strength = fit_beta_prior(host_counts)
    n_docs = F.col("docs")
    rate = mean + (F.col("failures") / n_docs - mean) * n_docs / (n_docs + strength)
    is_blocked = rate > max(max_failure_rate, mean)
    return host_counts.select(
        "host", rate.alias("host_failure_rate"), is_blocked.alias("host_blocked")
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of the prior by the method of moments.

    The strength is infinite if host failure rates vary no more than sampling noise explains.
    """
    docs, failures = F.col("docs"), F.col("failures")
    moments = [F.sum(value) for value in (docs, failures, docs**2, failures**2 / docs)]
    n_hosts, n_docs, n_failed, squared_docs, squared_failures = host_counts.agg(
        F.count("*"), *moments
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or mean in (0.0, 1.0):
        return mean, np.inf
    chi_square = (squared_failures - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_square - (n_hosts - 1)) / (
        n_docs - squared_docs / n_docs - (n_hosts - 1)
    )
    return mean, (
        max(1 / correlation - 1, _MIN_PRIOR_STRENGTH) if correlation > 0 else np.inf
    )


def _compute_metrics(portion: pa.RecordBatch) -> dict[str, np.ndarray]:
    texts = portion["text"].to_pylist()
    words = Spans(texts)

    def count_bytes_excluding(excluded: bytes) -> np.ndarray:
        return np.array(
            [len(text.translate(None, excluded)) for text in texts], np.int64
        )

    n_lines, n_distinct_lines = _count_lines(Spans(texts, LINE_BYTES), words)
    return {
        "n_words": words.counts,
        "word_chars": count_bytes_excluding(WHITESPACE_BYTES + _CONTINUATION_BYTES),
        "n_symbols": np.diff(words.text_starts) - 1 - count_bytes_excluding(SYMBOLS),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_echo_words": _count_adjacent_duplicates(words),
    }


def _salt_hashes_by_text(hashes: np.ndarray, counts_per_text: np.ndarray) -> np.ndarray:
    """Add a per-text salt so that hashes only match within the same text."""
    return hashes + np.repeat(
        splitmix64(np.arange(len(counts_per_text))), counts_per_text
    )


def _count_lines(lines: Spans, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    _, first_indices = np.unique(
        _salt_hashes_by_text(lines.hashes, lines.counts), return_index=True
    )
    text_ids = lengths_to_run_ids(lines.counts)[first_indices[has_words[first_indices]]]
    return sum_runs(has_words, lines.offsets), np.bincount(
        text_ids, minlength=len(lines.counts)
    )


def _count_repeated_words(words: Spans) -> np.ndarray:
    starts, windows_per_text = words.windows(REPEAT_WINDOW)
    hashes = _salt_hashes_by_text(
        words.window_hashes(starts, REPEAT_WINDOW), windows_per_text
    )
    unique_hashes, counts = count_unique(hashes)
    repeated, _ = find_matches(unique_hashes[counts > 1], hashes)
    return sum_runs(words.covered(starts[repeated], REPEAT_WINDOW), words.offsets)


def _count_adjacent_duplicates(words: Spans) -> np.ndarray:
    hashes = _salt_hashes_by_text(words.hashes, words.counts)
    return sum_runs(np.append(False, hashes[1:] == hashes[:-1]), words.offsets)
