"""Test chat windowing. All conversations and template injection attempts are synthetic."""

import dataclasses
import random
from collections import defaultdict
from importlib.resources import files

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from pesoledger.llm.chat import (
    END,
    START,
    TOKENS_PER_TURN,
    WindowBudget,
    build_chat_windows,
    parse_turns,
)
from pesoledger.llm.chunks import read_tokenizer
from pesoledger.llm.queries import BYTE_TOKENIZER, conversation_digests
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df, only_scalable_steps, values

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SMALL_BUDGET = WindowBudget(
    tokens=60, history_turns=2, history_tokens=25, segment_turns=16
)


def assert_round_trips(turns_df, budget):
    with duckdb.connect() as connection:
        connection.register("turns", turns_df.toArrow())
        sql = (files("pesoledger.llm") / "sql" / "conversation_digests.sql").read_text()
        expected = connection.sql(sql)
        actual = values(conversation_digests(turns_df, budget), *expected.columns)
        assert sorted(actual, key=repr) == sorted(expected.fetchall(), key=repr)


def build_greedy_windows(turns, budget):
    """Yield the turns, repeated-turn count and token count of each greedily packed window."""
    system_turns = turns[:1] if turns[0][0] == "system" else []
    costs = [len(text) + TOKENS_PER_TURN for _, text in turns]
    system_tokens = sum(costs[: len(system_turns)])
    costs = [0] * len(system_turns) + costs[len(system_turns) :]
    capacity, start = budget.tokens - system_tokens, 0
    while start < len(turns):
        history_start = start
        stop = start + 1
        history_budget = min(budget.history_tokens, capacity - costs[start])
        while (
            history_start > max(start - budget.history_turns, 0)
            and sum(costs[history_start - 1 : start]) <= history_budget
        ):
            history_start -= 1
        while stop < len(turns):
            if sum(costs[history_start : stop + 1]) > capacity and any(
                costs[start:stop]
            ):
                break
            stop += 1
        window_turns = (system_turns if history_start else []) + turns[
            history_start:stop
        ]
        yield window_turns, len(window_turns) - (stop - start), system_tokens + sum(
            costs[history_start:stop]
        )
        start = stop


def test_windows_match_hand_computed_example(spark):
    messages = [
        ("system", "Be kind"),
        ("user", "é?"),
        ("assistant", "<|x"),
        ("user", "more"),
        ("assistant", "no"),
    ]
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, 10 * n, *turn) for n, turn in enumerate(messages)]
    )
    windows_df = build_chat_windows(
        turns_df, WindowBudget(tokens=40, history_turns=2), tokens=lit(5)
    )
    system = "<|im_start|>system\nBe kind<|im_end|>\n"
    history = (
        "<|im_start|>assistant\n<\\|x<|im_end|>\n<|im_start|>user\nmore<|im_end|>\n"
    )
    first_text = f"{system}<|im_start|>user\né?<|im_end|>\n{history}"
    second_text = f"{system}{history}<|im_start|>assistant\nno<|im_end|>\n"
    assert values(windows_df.orderBy("first_turn")) == [
        (1, 1, first_text, [(first_text.index("<\\|x"), 4)], 0, 4, 40, False),
        (1, 5, second_text, [(second_text.index("no<"), 2)], 3, 1, 40, False),
    ]


@pytest.mark.usefixtures("large_table_paths")
@pytest.mark.parametrize("segment_turns", [1, 16, 1000])
def test_windows_match_greedy_reference_under_skew_for_any_segment_size(
    spark, segment_turns
):
    budget = dataclasses.replace(SMALL_BUDGET, segment_turns=segment_turns)
    rng, conversations = random.Random(0), {}
    for conv_id, length in enumerate(
        [700, 1, 1, 15, 16, 17, 32, *rng.choices(range(2, 12), k=60)]
    ):
        roles = [
            ["user", "system"][conv_id % 2 == 0],
            *rng.choices(["user", "assistant", "system"], k=length - 1),
        ]
        conversations[conv_id] = [
            (role, "x" * rng.choice([0, 3, 8, 12, 20, 70])) for role in roles
        ]
    rows = [
        (key, 3 * n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    with only_scalable_steps(spark):
        windows = build_chat_windows(
            create_df(spark, TURN_SCHEMA, rows).repartition(5), budget, F.length("text")
        )
        windows = windows.withColumn("shown", parse_turns(col("text")))
        windows = windows.orderBy("first_turn").collect()
    actual = defaultdict(list)
    for window in windows:
        actual[window.conv_id].append(
            (window.shown, window.repeated_turns, window.n_tokens)
        )
        assert window.over_budget == (window.n_tokens > SMALL_BUDGET.tokens)
        assert not window.over_budget or window.new_turns <= 1 + (
            window.first_turn == 1
        )
    assert actual == {
        key: list(build_greedy_windows(turns, SMALL_BUDGET))
        for key, turns in conversations.items()
    }


@pytest.mark.parametrize("budget", [SMALL_BUDGET, WindowBudget(history_turns=0)])
def test_injected_markers_nulls_ties_and_duplicates_round_trip(spark, budget):
    rng = random.Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "$1",
        "%",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=8)) for _ in range(150)),
    ]
    roles = [None, "", "system", "user", "assistant", "assistant", "a+b %\n<|im_end|>é"]
    rows = [
        (
            rng.choice([None, -1, 0, 1, 10]),
            rng.choice([None, *range(12)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += [
        *rows[:20],
        (7, 0, "assistant", "very long <" + "\\" * 100_000 + "| " + "word " * 200_000),
    ]
    assert_round_trips(
        with_conflicting_columns(create_df(spark, TURN_SCHEMA, rows)), budget
    )


def test_sample_conversations_round_trip(spark, sample):
    assert_round_trips(
        spark.read.parquet(f"{sample}/conversations.parquet"), WindowBudget(tokens=400)
    )


def test_many_short_turns_within_budget_form_one_window(spark):
    turns_df = create_df(spark, TURN_SCHEMA, [(1, n, "user", "x") for n in range(300)])
    windows_df = build_chat_windows(
        turns_df, WindowBudget(segment_turns=256), tokens=lit(1)
    )
    assert values(windows_df, "new_turns", "n_tokens") == [(300, 1800)]


def test_reported_token_count_is_an_upper_bound(spark, sample):
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    tokenizer.add_special_tokens([START, END])
    edge_case_df = create_df(
        spark,
        TURN_SCHEMA,
        [(-1, n, "é/語", f"<|{text}") for n, text in enumerate(EDGE_CASE_TEXTS)],
    )
    turns_df = spark.read.parquet(f"{sample}/conversations.parquet").unionByName(
        edge_case_df
    )
    windows = build_chat_windows(turns_df).collect()
    assert any(window.first_turn > 1 for window in windows)
    for window in windows:
        assert len(tokenizer.encode(window.text)) <= window.n_tokens
        assert window.over_budget or window.n_tokens <= WindowBudget.tokens


def test_empty_input_produces_no_windows(spark):
    assert build_chat_windows(create_df(spark, TURN_SCHEMA, [])).count() == 0
