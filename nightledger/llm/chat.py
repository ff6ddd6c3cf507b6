"""Split conversations into training windows within a token budget, using only DataFrame operations.

Prefix sums of token counts give each turn a ``start`` and an ``end`` offset. Windows align to these
offsets, so turns are never split. Each conversation is first divided into segments a few budgets
long that are windowed independently, so a long conversation is never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.chat_template import BOS_TOKEN, TURN_END, escape, header
from nightledger.llm.columns import left_join_null_safe, word_count
from nightledger.operators.sorted_rows import RangePartitionedRows
from nightledger.runtime import stage

MARKER_TOKENS = 4

_BUDGETS_PER_SEGMENT = 16


def format_conversations(
    turns_df: DataFrame, budget: int, history: int, token_count: Column | None = None
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per window.

    If a conversation's first turn is a system turn, every window starts with it. The window then
    repeats the most recent whole turns within ``history`` tokens, space permitting, and adds new
    turns while they fit the ``budget``. A turn costs ``MARKER_TOKENS`` plus its ``token_count``,
    which defaults to its word count. Each turn is new in exactly one window, and the loss mask can
    cover it only there.

    Returns ``conv_id``, ``first_turn`` (0-based index of the first new turn), ``formatted``,
    ``loss_spans`` (0-based code point spans of each new assistant text), ``n_repeated_turns``
    (turns before the first new one), ``n_tokens`` and ``over_budget``.

    A turn too long for any window becomes the only new turn of an ``over_budget`` window. A null
    text or role is treated as empty, a null ``turn`` sorts last, and null ids form one conversation.
    Rows with a duplicate ``turn`` are all kept, with ties broken by role and text alone. Other
    columns are ignored, and empty input yields no windows.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    offsets_df = stage(
        _add_turn_offsets(
            turns_df, word_count(F.col("text")) if token_count is None else token_count
        )
    )
    segments_df = _group_into_segments(
        offsets_df, budget * _BUDGETS_PER_SEGMENT, history
    )
    return _format_windows(_split_into_windows(segments_df, budget, history), budget)


def _add_turn_offsets(turns_df: DataFrame, token_count: Column) -> DataFrame:
    """Build a ``turn`` struct with each turn's index, token offsets, role, header and escaped text."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    cost = F.greatest(token_count, F.lit(0)).cast("long") + MARKER_TOKENS
    prepared_df = turns_df.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        F.xxhash64(text).alias("tie_break"),
        escape(text).alias("text"),
        cost.alias("cost"),
    )
    prefix_sums = (
        RangePartitionedRows.of(
            prepared_df, ["conv_id", "unnumbered", "turn", "role", "tie_break"]
        )
        .with_sum_before("place", F.lit(1), ["conv_id"])
        .with_sum_before("start", F.col("cost"), ["conv_id"])
    )
    end = F.col("start") + F.col("cost")
    role_header = header(F.col("role"))
    turn = F.struct(
        "place", "start", end.alias("end"), "role", role_header.alias("header"), "text"
    )
    return prefix_sums.rows.select("conv_id", turn.alias("turn"))


def _group_into_segments(
    offsets_df: DataFrame, segment_length: int, history: int
) -> DataFrame:
    """Collect the ``turns`` starting in each segment, preceded by any ``system`` turn and history."""

    def is_system(turn: Column) -> Column:
        return (turn["place"] == 0) & (turn["role"] == "system")

    start = F.col("turn.start")
    segment_starts = [
        offset - offset % segment_length for offset in (start, start + history)
    ]
    exploded_df = offsets_df.withColumn(
        "begin", F.explode(F.array_distinct(F.array(*segment_starts)))
    )
    later_segments_df = (
        exploded_df.where("begin > 0").select("conv_id", "begin").distinct()
    )
    system_turns_df = offsets_df.where(is_system(F.col("turn")))
    system_copies_df = left_join_null_safe(
        later_segments_df, system_turns_df, {"conv_id": F.col("conv_id")}
    ).dropna(subset="turn")

    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
    segments_df = (
        exploded_df.unionByName(system_copies_df)
        .groupBy("conv_id", "begin")
        .agg(sorted_turns)
    )
    first_turn = F.get("turns", 0)
    return segments_df.withColumn("system", F.when(is_system(first_turn), first_turn))


def _split_into_windows(segments_df: DataFrame, budget: int, history: int) -> DataFrame:
    """Return each window's ``turns``; those starting at or after offset ``new_from`` are new."""
    turns = F.col("turns")
    system_end = F.coalesce("system.end", F.lit(0))
    available_tokens = budget - system_end

    def assign_turn(spans: Column, turn: Column) -> Column:
        min_start = F.greatest(turn["start"] - history, turn["end"] - available_tokens)
        history_start = F.array_min(
            F.filter(turns["start"], lambda start: start >= min_start)
        )
        window_start = F.greatest(F.least(history_start, turn["start"]), system_end)
        new_span = F.struct(
            window_start.alias("shown_from"), turn["start"].alias("new_from")
        )
        fits_window = (
            turn["end"] - F.try_element_at(spans, F.lit(-1))["shown_from"]
            <= available_tokens
        )
        return F.when(fits_window, spans).otherwise(F.array_append(spans, new_span))

    def build_window(span: Column, index: Column) -> Column:
        window_end = F.coalesce(
            F.get("spans", index + 1)["new_from"], F.array_max(turns["end"])
        )
        window_turns = F.filter(
            turns,
            lambda turn: turn["start"].between(span["shown_from"], window_end - 1),
        )
        with_system = F.array_compact(F.array_prepend(window_turns, F.col("system")))
        return F.struct(span["new_from"].alias("new_from"), with_system.alias("turns"))

    segment_turns = F.filter(turns, lambda turn: turn["start"] >= F.col("begin"))
    empty_spans = F.array().cast("ARRAY<STRUCT<shown_from: BIGINT, new_from: BIGINT>>")
    spans_df = segments_df.withColumn(
        "spans", F.aggregate(segment_turns, empty_spans, assign_turn)
    )
    return spans_df.select("conv_id", F.inline(F.transform("spans", build_window)))


def _format_windows(windows_df: DataFrame, budget: int) -> DataFrame:
    def is_new(turn: Column) -> Column:
        return turn["start"] >= F.col("new_from")

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["header"])
        length = F.length(turn["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        is_target = is_new(turn) & (turn["role"] == "assistant")
        spans = F.when(is_target, F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(
            (start + length + len(TURN_END)).alias("at"), spans.alias("spans")
        )

    empty_spans = F.array().cast("ARRAY<STRUCT<start: INT, length: INT>>")
    initial_acc = F.struct(
        F.lit(len(BOS_TOKEN)).alias("at"), empty_spans.alias("spans")
    )
    texts = F.transform(
        "turns", lambda t: F.concat(t["header"], t["text"], F.lit(TURN_END))
    )
    new_turns = F.filter("turns", is_new)
    token_count = F.aggregate(
        "turns", F.lit(0).cast("long"), lambda acc, t: acc + t["end"] - t["start"]
    )
    return windows_df.select(
        "conv_id",
        F.array_min(new_turns["place"]).alias("first_turn"),
        F.concat(F.lit(BOS_TOKEN), F.array_join(texts, "")).alias("formatted"),
        F.aggregate("turns", initial_acc, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
        (F.size("turns") - F.size(new_turns)).alias("n_repeated_turns"),
        token_count.alias("n_tokens"),
        (token_count > budget).alias("over_budget"),
    )
