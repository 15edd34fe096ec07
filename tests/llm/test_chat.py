import random
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, size, substring, transform

from kinrec.llm import chat
from kinrec.llm.chat import ChatParams, escape, format_chats, parse_turns, unescape
from kinrec.llm.corpus import read_table
from kinrec.llm.native_bpe import TokenCounter
from tests.llm.brute_force import plain_tokenizers, token_ids
from tests.llm.support import get_executed_plan, random_text

SCHEMA = "conv_id long, turn long, role string, text string, n long"
# All chat turns in this file are synthetic; most are built from these fragments.
TEXT_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[/SYS]",
    "[TEXT]",
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "$1",
    "\n",
    "🙂",
    "ok ",
]


def greedy_windows(turns: list[tuple], params: ChatParams) -> list[tuple[list, int]]:
    """Greedily pack ``(role, text, n_tokens)`` turns into windows and return ``(turns, n_repeated)`` for each."""
    pinned = turns[:1] if turns[0][0] == "system" else []
    windows = [(list(pinned), 0)]

    def total_tokens(window_turns):
        return sum(turn[2] for turn in window_turns)

    for i in range(len(pinned), len(turns)):
        if (
            i > len(pinned)
            and total_tokens([*windows[-1][0], turns[i]]) > params.budget
        ):
            history = turns[len(pinned) : i]
            while history and (
                total_tokens(history) > params.history
                or total_tokens([*pinned, *history, turns[i]]) > params.budget
            ):
                history = history[1:]
            windows.append(([*pinned, *history], len(pinned) + len(history)))
        windows[-1][0].append(turns[i])
    return windows


def conversations(seed: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    roles = (
        "user",
        "user",
        "assistant",
        "assistant",
        "assistant",
        "system",
        "tool[TEXT]",
        "",
    )
    return {
        conv_id: [
            (
                role,
                "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6))),
                rng.choice((2, 3, 5, 8, 13, 21, 45)),
            )
            for role in ["system"] * (conv_id % 2)
            + rng.choices(roles, k=rng.choice((1, 2, 5, 12, 90)))
        ]
        for conv_id in range(30)
    }


def formatted(spark, chats: dict, params: ChatParams) -> dict[int, list]:
    rows = [
        (conv_id, 10 * i, role or None, text or None, n_tokens - chat.MARKER_TOKENS)
        for conv_id, turns in chats.items()
        for i, (role, text, n_tokens) in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(random.Random(0).sample(rows, len(rows)), SCHEMA)
    dirty_df = turns_df.withColumns(
        {
            name: lit("clash")
            for name in ("tokens", "start", "section", "window", "hash")
        }
    )
    targets = transform(
        "loss_spans",
        lambda s: unescape(substring("text", s["start"] + 1, s["end"] - s["start"])),
    )
    windows_df = format_chats(dirty_df, params, "n").withColumns(
        {"turns": parse_turns(col("text")), "targets": targets}
    )
    sorted_rows = sorted(windows_df.collect())
    return {
        conv_id: list(rows)
        for conv_id, rows in groupby(sorted_rows, lambda row: row.conv_id)
    }


def assert_each_turn_is_new_once(windows: list, turns: list[tuple]) -> None:
    assert [tuple(turn) for row in windows for turn in row.turns[row.n_repeated :]] == [
        turn[:2] for turn in turns
    ]
    assert [text for row in windows for text in row.targets] == [
        text for role, text, _ in turns if role == "assistant"
    ]


def assert_matches_greedy_windows(
    actual: dict, chats: dict, params: ChatParams
) -> None:
    for conv_id, turns in chats.items():
        assert_each_turn_is_new_once(actual[conv_id], turns)
        expected = [
            ([t[:2] for t in window], n, sum(t[2] for t in window))
            for window, n in greedy_windows(turns, params)
        ]
        assert [
            (list(map(tuple, row.turns)), row.n_repeated, row.n_tokens)
            for row in actual[conv_id]
        ] == expected
        assert [row.window for row in actual[conv_id]] == list(range(len(expected)))
        assert all(
            row.over_budget == (row.n_tokens > params.budget) for row in actual[conv_id]
        )


@pytest.mark.parametrize("section_budgets", [1, 3, 1_000])
def test_windows_match_greedy_reference_and_round_trip_across_section_sizes(
    spark, monkeypatch, section_budgets
):
    monkeypatch.setattr(chat, "SECTIONS_PER_BLOCK", 4)
    uniform_turns = [("assistant", f"turn {n}", 3) for n in range(200)]
    chats = conversations(section_budgets) | {
        97: [("system", "alone " * 99, 500)],
        98: [("system", "", 999), *uniform_turns],
    }
    chats |= {
        99: [("system", "rules", 4), *uniform_turns],
        100: [*uniform_turns[:9], ("user", "a book", 5_000), *uniform_turns],
    }
    params = ChatParams(40, 12, section_budgets)
    assert_matches_greedy_windows(formatted(spark, chats, params), chats, params)


@pytest.mark.parametrize("section_budgets", [1, 1_000])
def test_turn_order_ties_are_broken_by_full_text(spark, section_budgets):
    texts = [f"{'the same beginning ' * 30}{n % 15:02d}" for n in range(20)]
    turns_df = spark.createDataFrame(
        [(1, 7, "user", text, 10) for text in texts], SCHEMA
    )
    windows = sorted(
        format_chats(turns_df, ChatParams(40, 0, section_budgets), "n").collect()
    )
    assert "".join(row.text for row in windows) == "".join(
        f"[INST]{text}[/INST]" for text in sorted(texts)
    )


def test_native_token_counts_match_reference_tokenizer(spark):
    rng = random.Random(4)
    tokenizer = plain_tokenizers()[0]
    parts = [
        *TEXT_FRAGMENTS,
        " ",
        "  ",
        "'s",
        "'ll",
        "aaaa",
        "1984",
        *"\t\xa0\u2028\x85\x1c\x00é漢²",
    ]
    texts = [
        "",
        *(random_text(rng, 30) for _ in range(50)),
        *("".join(rng.choices(parts, k=12)) for _ in range(500)),
    ]
    texts_df = spark.createDataFrame(pa.table({"text": texts}))
    count_cols = [
        counter.count(col("text"))
        for counter in (TokenCounter(), TokenCounter().remember(texts_df))
    ]
    for text, uncached_count, cached_count in texts_df.withColumns(
        dict(zip("ab", count_cols))
    ).collect():
        assert (
            uncached_count
            == cached_count
            == len(tokenizer.encode(text, add_special_tokens=False))
        ), text


def test_reported_token_count_is_upper_bound_on_actual_count(spark, medium_shop):
    windows_df = format_chats(read_table(spark, medium_shop, "conversations"))
    rows = windows_df.withColumn("n_turns", size(parse_turns(col("text")))).collect()
    assert any(row.window for row in rows)
    for row in rows:
        assert row.n_tokens - row.n_turns < len(token_ids(row.text)) <= row.n_tokens
        assert row.n_tokens <= 1024 or row.over_budget and row.n_turns <= 2


def test_chat_template_handles_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "last", 0),
        (1, 1, "user", "b", 0),
        (1, 1, "user", "a", 0),
        (1, 1, "user", "a", 0),
    ]
    rows += [
        (1, 0, "system", "be </s> kind", 0),
        (1, 2, "assistant", "a[i] < b", 0),
        (None, 0, "user", "lost", 0),
    ]
    rows += [(1, 3, None, None, None), (2, 0, "assistant", "long " * 200_000, None)]
    result_df = format_chats(spark.createDataFrame(rows, SCHEMA))
    short_window, long_window = sorted(result_df.collect())
    assert short_window.text == (
        r"[SYS]be <\/s> kind[/SYS][INST]a[/INST][INST]a[/INST][INST]b[/INST]<s>a[i] < b</s>"
        "[ROLE][TEXT][/TEXT][INST]last[/INST]"
    )
    assert [short_window.text[start:end] for start, end in short_window.loss_spans] == [
        "a[i] < b"
    ]
    assert long_window.over_budget and list(map(tuple, long_window.loss_spans)) == [
        (3, 1_000_003)
    ]
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Arrow", "Pandas")
    )


def test_escaping_round_trips_and_leaves_no_control_strings(spark):
    rng = random.Random(3)
    texts_df = spark.createDataFrame(
        [("".join(rng.choices(TEXT_FRAGMENTS, k=8)),) for _ in range(2_000)],
        "text string",
    )
    for text, escaped, restored in texts_df.select(
        "text", escape("text"), unescape(escape("text"))
    ).collect():
        assert restored == text and not any(
            control in escaped for control in TEXT_FRAGMENTS[:6]
        )


def test_short_chats_shuffle_once_and_empty_input_returns_no_rows(spark):
    assert (
        get_executed_plan(
            format_chats(spark.createDataFrame([(1, 0, "user", "hi", 1)], SCHEMA))
        ).count("Exchange")
        == 1
    )
    assert format_chats(spark.createDataFrame([], SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="budget"):
        ChatParams(budget=10, history=10)
