r"""Chat formatting into windows of bounded length, with built-in functions only.

The template is ``[SYS]text[/SYS]``, ``[INST]text[/INST]`` and ``<s>text</s>`` for system, user and assistant, and
``[ROLE]name[TEXT]text[/TEXT]`` for any other role. Where a text or a role contains one of these control strings, a
backslash is put after its first character (``<\/s>``), and one more if it has some there already. All other text
stays as it is, and ``unescape`` gives back the original.

Windows are chosen greedily from the prefix sums of the turns' tokens. All that one window hands on to the turns after
it is ``since``, the sum at which it began. A long conversation can therefore be cut into sections: each works out what
it makes of every ``since`` that it could be handed, these small tables are chained, and each section then goes on
exactly where the one before it left off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    transform_values,
    try_element_at,
    when,
    zip_with,
)

from kinrec.llm.corpus import SPANS, running_total, settle
from kinrec.llm.native_bpe import TokenCounter
from kinrec.operators.skew import skew_safe_join, with_group_totals
from kinrec.params import require_count

MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_TEXT = "[/TEXT]"
CONTROL_TAIL = r"\\*/?(?:s>|(?:SYS|INST|ROLE|TEXT)\])"
TURN = r"(?s)(\[SYS\]|\[INST\]|<s>|\[ROLE\].*?\[TEXT\])(.*?)(?:\[/SYS\]|\[/INST\]|</s>|\[/TEXT\])"
# What the two markers of a turn add to a count that the caller gives.
MARKER_TOKENS = 2
TURN_ORDER = ["unnumbered", "turn", "role"]
SECTION = ["conv_id", "section"]
SECTIONS_PER_BLOCK = 64
# The ``since`` of a window that has room for nothing more.
CLOSED = -(2**62)


@dataclass(frozen=True)
class ChatParams:
    """The size of the windows.

    Attributes:
        budget: the most tokens of a window, markers included.
        history: the most of them that repeat turns other than the system's.
        section_budgets: a task takes about so many budgets of a conversation at a time. It changes no result.
    """

    budget: int = 1024
    history: int = 256
    section_budgets: int = 256

    def __post_init__(self) -> None:
        require_count("history", self.history, 0)
        require_count("budget", self.budget, self.history + 1)
        require_count("section_budgets", self.section_budgets, 1)


def escape(text: Column) -> Column:
    """Make a text free of control strings, reversibly."""
    return regexp_replace(text, rf"([<\[])({CONTROL_TAIL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, rf"([<\[])\\({CONTROL_TAIL})", "$1$2")


def parse_turns(text: Column) -> Column:
    """The ``(role, text)`` of the turns in a formatted window, unescaped."""

    def turn(opening: Column, body: Column) -> Column:
        name = substring(
            opening, lit(len(ROLE) + 1), length(opening) - len(ROLE + TEXT)
        )
        roles = {markers[0]: role for role, markers in MARKERS.items()}
        return struct(
            _map_values(opening, roles, unescape(name)).alias("role"),
            unescape(body).alias("text"),
        )

    return zip_with(
        regexp_extract_all(text, lit(TURN), 1),
        regexp_extract_all(text, lit(TURN), 2),
        turn,
    )


def format_chats(
    turns: DataFrame,
    params: ChatParams = ChatParams(),
    tokens: str | TokenCounter | None = None,
) -> DataFrame:
    """Format rows of ``(conv_id, turn, role, text)`` as training windows that begin and end between turns.

    Returns ``(conv_id, window, text, n_tokens, n_repeated, loss_spans, over_budget)``. Windows are numbered from 0
    and each takes new turns while the budget lasts. The first ``n_repeated`` turns of a later window are context
    only: the system turn, if the conversation opens with one, and the latest earlier turns that fit. ``loss_spans``
    are the code points of the new assistant texts, so each is a target exactly once. No turn is ever cut: one that
    does not fit beside the system turn has a window of its own, marked ``over_budget``.

    ``tokens`` is the counter for the formatted turns, by default that of the default tokenizer. ``n_tokens`` is their
    sum; a window encoded as a whole has no more, and at most one fewer per turn. For another kind of tokenizer,
    ``tokens`` may name a column with each text's count. Markers are then one token each, and a null count is bytes.

    A null text or role is empty, and a row without ``conv_id`` is ignored. Every other row is a turn, repeated or
    not: those without a number come last, and equal numbers go by role and whole text. Other columns are ignored, and
    an empty table gives no windows.
    """
    rows = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        coalesce("turn", lit(0)).alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        (col(tokens) if isinstance(tokens, str) else lit(None))
        .cast("long")
        .alias("tokens"),
    )
    formatted = concat(*_format_turn_parts(col("role"), col("text")))
    if isinstance(tokens, str):
        given = greatest("tokens", lit(0)) + MARKER_TOKENS
        counted = when(col("tokens").isNull(), octet_length(formatted)).otherwise(given)
    else:
        counted = (
            (tokens or TokenCounter()).remember(rows.select(formatted)).count(formatted)
        )
    return _render(_windows(_build_sections(rows, counted, params), params), params)


def _map_values(value: Column, table: dict[str, str], otherwise: Column) -> Column:
    return coalesce(
        *(when(value == key, result) for key, result in table.items()), otherwise
    )


def _format_turn_parts(role: Column, text: Column) -> tuple[Column, Column, Column]:
    """The opening, the body and the closing of a formatted turn."""
    named = concat(lit(ROLE), escape(role), lit(TEXT))
    opening = _map_values(
        role, {name: markers[0] for name, markers in MARKERS.items()}, named
    )
    closing = _map_values(
        role, {name: markers[1] for name, markers in MARKERS.items()}, lit(END_TEXT)
    )
    return opening, escape(text), closing


def _build_sections(rows: DataFrame, tokens: Column, params: ChatParams) -> DataFrame:
    """``(conv_id, section, pinned, turns, entry)``. A conversation of few bytes is one section from the start."""
    size = F.sum(octet_length("text") + octet_length("role") + MARKER_TOKENS)
    is_long = (size > params.budget * params.section_budgets) & (count("*") > 1)
    long_ids = settle(
        rows.groupBy("conv_id")
        .agg(is_long.alias("is_long"))
        .filter("is_long")
        .select("conv_id")
    )

    def whole(short: DataFrame) -> DataFrame:
        in_order = Window.partitionBy(*SECTION).orderBy(*TURN_ORDER, "text")
        end = F.sum("tokens").over(
            in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        placed = short.withColumns(
            {"tokens": tokens, "section": lit(0).cast("long"), "is_own": lit(True)}
        )
        return _collect_section_turns(
            placed.withColumn("start", end - col("tokens")), params, True
        ).withColumn("entry", _state())

    if long_ids.isEmpty():
        return whole(rows)
    long = settle(
        skew_safe_join(rows, long_ids, "conv_id").withColumn("tokens", tokens)
    )
    return whole(skew_safe_join(rows, long_ids, "conv_id", "left_anti")).unionByName(
        _split_long_conversations(long, params)
    )


def _split_long_conversations(rows: DataFrame, params: ChatParams) -> DataFrame:
    """The sections of long conversations, with copies of the system turn and of a budget of turns on both sides."""
    size = params.budget * params.section_budgets
    start = col("start")
    # Sort keys are sampled by the driver, so a text is one only where it has to break a tie.
    keyed = with_group_totals(rows, ["conv_id", *TURN_ORDER], "n").withColumn(
        "tie", when(col("n") > 1, col("text"))
    )
    placed = running_total(keyed, [*TURN_ORDER, "tie"], "tokens", "start", ["conv_id"])
    placed = settle(placed.select("conv_id", "role", "text", "tokens", "start"), rows)

    near = sequence(
        *(
            floor(greatest(start + side * params.budget, lit(0)) / size)
            for side in (-1, 1)
        )
    )
    copies = placed.filter(~_is_pinned()).withColumn("section", explode(near))
    copies = copies.withColumn("is_own", col("section") == floor(start / size))
    systems = skew_safe_join(
        copies.select(*SECTION).distinct(), placed.filter(_is_pinned()), "conv_id"
    )
    sections = settle(
        _collect_section_turns(
            copies.unionByName(systems.withColumn("is_own", lit(False))), params, False
        ),
        placed,
    )

    def leaving(since: Column) -> Column:
        def take(state: Column, turn: Column) -> Column:
            return when(
                _starts_new_window(turn, state["since"], params),
                _state(turn["since"], state["n"] + 1),
            ).otherwise(state)

        return aggregate("turns", _state(since), take)

    begin = col("section") * size
    entries = array_append(
        F.filter("turns.start", lambda earlier: earlier < begin), lit(CLOSED)
    )
    moves = sections.select(
        *SECTION, map_from_arrays(entries, transform(entries, leaving)).alias("moves")
    )
    return sections.join(_resolve_entry_states(settle(moves)), SECTION)


def _is_pinned() -> Column:
    return (col("start") == 0) & (col("role") == "system")


def _state(since: Column | int = CLOSED, n_windows: Column | int = 0) -> Column:
    """Where the content of the open window begins, and how many windows have been opened."""
    return struct(
        lit(since).cast("long").alias("since"), lit(n_windows).cast("long").alias("n")
    )


def _collect_section_turns(
    placed: DataFrame, params: ChatParams, is_whole: bool
) -> DataFrame:
    """One row per section with its ``turns`` in order, each with the ``since`` of a window that it would open.

    ``pinned`` is the size of the system turn, which opens a window only if there is no other turn to do so.
    """
    section = Window.partitionBy(*SECTION).orderBy("start")
    start = col("start")
    end = col("end")
    everything = section.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    facts = {
        "end": start + col("tokens"),
        "pinned": F.max(when(_is_pinned(), col("tokens")).otherwise(0)).over(
            everything
        ),
        "may_open": when(
            _is_pinned(), (count("*").over(everything) == 1) & is_whole
        ).otherwise(col("is_own")),
        "recent": collect_list(start).over(
            section.rangeBetween(-params.history, Window.currentRow)
        ),
    }
    reach = least(end - (params.budget - col("pinned")), start)
    since = greatest(
        array_min(F.filter("recent", lambda earlier: earlier >= reach)), "pinned"
    ).alias("since")
    turns = sort_array(
        collect_list(struct(start, end, since, "may_open", "role", "text"))
    )
    return (
        placed.withColumns(facts).groupBy(*SECTION, "pinned").agg(turns.alias("turns"))
    )


def _starts_new_window(turn: Column, since: Column, params: ChatParams) -> Column:
    return turn["may_open"] & (turn["end"] - since > params.budget - col("pinned"))


def _resolve_entry_states(steps: DataFrame) -> DataFrame:
    """``(conv_id, section, entry)`` from ``moves``, the state in which each section is left for each ``since``.

    Blocks of sections are chained into one, until a conversation is a single block. Then states are handed down again.
    """

    def follow(state: Column, part: Column) -> Column:
        step = coalesce(
            try_element_at(part["moves"], state["since"]), part["moves"][CLOSED]
        )
        return _state(step["since"], state["n"] + step["n"])

    def enter(part: Column, index: Column) -> Column:
        return struct(
            part["section"],
            aggregate(F.slice("parts", 1, index), "entry", follow).alias("entry"),
        )

    parts = array_sort(
        collect_list(struct("section", "moves")),
        lambda a, b: (a.section - b.section).cast("int"),
    )
    block = floor(col("section") / SECTIONS_PER_BLOCK).alias("block")
    blocks = settle(
        steps.groupBy("conv_id", block).agg(parts.alias("parts"))
    ).withColumnRenamed("block", "section")
    if blocks.filter("section > 0").isEmpty():
        entered = blocks.withColumn("entry", _state())
    else:
        moves = transform_values(
            col("parts")[0].moves,
            lambda key, _: aggregate("parts", _state(key), follow),
        )
        entered = blocks.join(
            _resolve_entry_states(blocks.select(*SECTION, moves.alias("moves"))),
            SECTION,
        )
    return entered.select("conv_id", inline(transform("parts", enter))).toDF(
        *SECTION, "entry"
    )


def _windows(sections: DataFrame, params: ChatParams) -> DataFrame:
    """``(conv_id, window, turns, n_repeated)`` for the windows that open in each section."""
    pinned = col("pinned")

    def place(spans: Column, turn: Column) -> Column:
        since = coalesce(try_element_at(spans, lit(-1))["since"], col("entry.since"))
        span = struct(turn["since"].alias("since"), turn["start"].alias("new"))
        return when(
            _starts_new_window(turn, since, params), array_append(spans, span)
        ).otherwise(spans)

    def window(span: Column, index: Column) -> Column:
        def holds(turn: Column) -> Column:
            fits = (turn["start"] <= span["new"]) | (
                turn["end"] - span["since"] <= params.budget - pinned
            )
            return (turn["end"] <= pinned) | (turn["start"] >= span["since"]) & fits

        number = (col("entry.n") + index).alias("window")
        return struct(
            number, F.filter("turns", holds).alias("turns"), span["new"].alias("new")
        )

    spans = aggregate(
        "turns", array().cast("array<struct<since: long, new: long>>"), place
    )
    windows = sections.withColumn("spans", spans).select(
        "conv_id", inline(transform("spans", window))
    )
    n_repeated = F.size(F.filter("turns", lambda turn: turn["start"] < col("new")))
    return windows.withColumn(
        "n_repeated", when(col("window") > 0, n_repeated).otherwise(0)
    )


def _render(windows: DataFrame, params: ChatParams) -> DataFrame:
    def dress(turn: Column, index: Column) -> Column:
        opening, body, closing = _format_turn_parts(turn["role"], turn["text"])
        is_target = (
            (turn["role"] == "assistant") & (index >= col("n_repeated"))
        ).alias("is_target")
        return struct(
            opening.alias("opening"),
            body.alias("body"),
            closing.alias("closing"),
            is_target,
        )

    def mask(state: Column, part: Column) -> Column:
        start = state["at"] + length(part["opening"])
        end = start + length(part["body"])
        marked = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(part["is_target"], marked).otherwise(state["spans"])
        return struct((end + length(part["closing"])).alias("at"), spans.alias("spans"))

    n_tokens = aggregate(
        "turns",
        lit(0).cast("long"),
        lambda total, turn: total + turn["end"] - turn["start"],
    )
    dressed = windows.withColumns(
        {"parts": transform("turns", dress), "n_tokens": n_tokens}
    )
    text = array_join(
        transform(
            "parts", lambda part: concat(part["opening"], part["body"], part["closing"])
        ),
        "",
    )
    unmasked = struct(lit(0).alias("at"), array().cast(SPANS).alias("spans"))
    return dressed.select(
        "conv_id",
        "window",
        text.alias("text"),
        "n_tokens",
        "n_repeated",
        aggregate("parts", unmasked, mask, lambda state: state["spans"]).alias(
            "loss_spans"
        ),
        (col("n_tokens") > params.budget).alias("over_budget"),
    )
