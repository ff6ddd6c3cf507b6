"""All conversations in these tests are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from nightledger.llm import chat_template, queries
from nightledger.llm.chat import MARKER_TOKENS, format_conversations
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def brute_force_digests(ordered_rows) -> set[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in ordered_rows:
        conversations[conv_id].append((role or "", text or ""))
    digests = set()
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(part.encode()).hexdigest() for part in (full_text, loss_text)
        ]
        digests.add((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def test_formats_conversation_into_expected_windows(spark):
    messages = ["be brief", "q1", "a1", "q2", "a2 </s>"]
    roles = ["system", *["user", "assistant"] * 2]
    turns_df = create_turns_df(
        spark, [(1, n, *turn) for n, turn in enumerate(zip(roles, messages))]
    )
    windows_df = format_conversations(turns_df, budget=22, history=10)
    assert "Python" not in get_physical_plan(windows_df)
    system = "<s><|system|>\nbe brief</s>\n"
    overlap = "<|assistant|>\na1</s>\n<|user|>\nq2</s>\n"
    assert collect_sorted_tuples(windows_df) == [
        (1, 0, f"{system}<|user|>\nq1</s>\n{overlap}", [(57, 2)], 0, 21, False),
        (
            1,
            4,
            f"{system}{overlap}<|assistant|>\na2 <\\/s></s>\n",
            [(78, 8)],
            3,
            22,
            False,
        ),
    ]


def test_long_conversation_satisfies_window_invariants(spark, at_scale):
    rng, budget, history = random.Random(0), 60, 20
    messages = [("system", "be brief")]
    messages += [
        (
            ("user", "assistant")[n % 2],
            generate_text(n, rng.choice([0, 2, 5, 9, 14, 30, 70])),
        )
        for n in range(1500)
    ]
    turns_df = create_turns_df(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)]
    )
    windows_df = format_conversations(turns_df, budget, history).withColumns(
        {
            "turns": chat_template.parse_turns(F.col("formatted")),
            "targets": chat_template.extract_span_texts(
                F.col("formatted"), F.col("loss_spans")
            ),
        }
    )

    def count_tokens(turns) -> int:
        return sum(len(split_words(text)) + MARKER_TOKENS for _, text in turns)

    n_seen, n_repeated = 0, 0
    for window in sorted(windows_df.collect(), key=lambda row: row.first_turn):
        repeated_turns = window.turns[1 : window.n_repeated_turns]
        new_turns = window.turns[window.n_repeated_turns :]
        assert (window.first_turn, window.turns[0]) == (n_seen, messages[0])
        assert (
            repeated_turns + new_turns
            == messages[n_seen - len(repeated_turns) : n_seen + len(new_turns)]
        )
        assert window.targets == [
            text for role, text in new_turns if role == "assistant"
        ]
        assert count_tokens(
            repeated_turns
        ) <= history and window.n_tokens == count_tokens(window.turns)
        assert window.n_tokens <= budget or (
            window.over_budget and len(window.turns) == 2
        )
        n_seen = n_seen + len(new_turns)
        n_repeated = n_repeated + len(repeated_turns)
    assert n_seen == len(messages) and n_repeated > 100


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        *"<[\\|\n$",
        "/s>",
        "INST]",
        "|>\n",
        "</s>\n",
        "🙂",
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 50_000)]
    texts += ["".join(rng.choices(fragments, k=8)) for _ in range(300)]
    rows = [(n % 7, n, "assistant", text) for n, text in enumerate(texts)]
    rows += [
        (10, n, role, "hi")
        for n, role in enumerate([None, "", "a b+%|>\n</s>\n", "system"])
    ]
    rows += [(11, 0, "user", "twice")] * 2 + [(11, None, "assistant", "last")]
    rows += [
        (None, 0, "system", "alone"),
        (12, 0, "system", generate_text(0, 600)),
        (12, 1, "user", ""),
    ]
    digests_df = queries.compute_chat_digests(
        add_conflicting_columns(create_turns_df(spark, rows[::-1]), "start")
    )
    assert {
        row[:5] for row in collect_sorted_tuples(digests_df)
    } == brute_force_digests(rows)


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = queries.read_conversations(spark, sample_dir)
    digests = collect_sorted_tuples(queries.compute_chat_digests(turns_df))
    assert {row[:5] for row in digests} == brute_force_digests(
        collect_sorted_tuples(turns_df)
    )
    assert max(row[-1] for row in digests) > 1


def test_empty_input_returns_no_windows(spark):
    assert format_conversations(create_turns_df(spark, []), 10, 0).isEmpty()
