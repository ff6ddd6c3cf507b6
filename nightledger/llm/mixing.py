"""Mix sources to target weights by upsampling or downsampling each source's documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.columns import left_join_null_safe, word_count
from nightledger.operators.ranking import with_surrogate_key
from nightledger.runtime import stage

WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""
    _validate_weights([*weights.values(), others])

    def assign_weights(sources: DataFrame) -> DataFrame:
        source = F.col("source")
        cases = [
            F.when(source.eqNullSafe(name), float(weights[name])) for name in weights
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(others))))

    return assign_weights


def cycled_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    _validate_weights(cycle)

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_surrogate_key(sources, "weight", ["source"], after=-1)
        weights = F.lit([float(weight) for weight in cycle])
        return numbered.withColumn(
            "weight", F.get(weights, F.col("weight") % len(cycle))
        )

    return assign_weights


def mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` so that each ``source`` reaches its target size.

    See ``compute_source_targets`` and ``repeat``. Sizes are word counts; a null or empty text has
    size 0 and is sampled at the same rate as the rest of its source. Null is treated as a separate
    source. Duplicate rows each count towards the size and get the same random draw. No columns are
    added or changed, so copies of a document share its ``doc_id``. Empty input returns no rows.
    """
    targets = compute_source_targets(
        with_document_size(docs), weight_fn, share, max_rate
    )
    packed = docs.select(F.struct("*").alias("document"), "doc_id", "source")
    return repeat(packed, targets, seed).select("document.*")


def with_document_size(docs: DataFrame) -> DataFrame:
    """Add the word count as ``size``. Any other token count can be used instead."""
    return docs.withColumn("size", word_count(F.col("text")))


def compute_source_targets(
    sized: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return the ``source_size``, ``target`` size and sampling ``rate`` for each ``source``.

    A budget of ``share`` times the corpus size is allocated by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed among the other sources.
    If every source with a positive weight is capped, the mix is smaller than requested.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    total_size = F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
    sources = stage(weight_fn(stage(sized.groupBy("source").agg(total_size))))
    cap = size * float(max_rate)

    # Water-filling: raise the scale (words per unit of weight) until no more sources hit their cap.
    scale = 0.0
    while True:
        is_capped = cap <= scale * weight
        remaining = F.sum(size) * share - F.sum(F.when(is_capped, cap).otherwise(0))
        new_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            break
        scale = new_scale

    target = F.least(cap, scale * weight)
    rate = F.when(size == 0, 0.0).otherwise(
        F.least(F.lit(float(max_rate)), scale * weight / size)
    )
    return sources.select("source", size, target.alias("target"), rate.alias("rate"))


def repeat(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability ``rate % 1``.

    The random draw is a hash of ``seed`` and ``doc_id``, so it is deterministic under any
    partitioning, and rows with a null id share one draw. Adds ``rate`` and a zero-based ``copy``.
    """
    with_rate = left_join_null_safe(
        docs, targets.select("source", "rate"), {"source": F.col("source")}
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2**53
    n_copies = F.floor("rate") + (draw < F.col("rate") % 1).cast("int")
    copy_indices = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies.cast("int") - 1))
    return with_rate.withColumn("copy", F.explode(copy_indices))


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(weight >= 0 for weight in weights):
        raise ValueError("give at least one weight, and none below zero")
