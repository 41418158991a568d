"""Format conversations as training windows within a token budget.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Text is escaped by inserting a backslash into every ``<|`` (one more if it already has any), and
roles are URL-encoded. Neither can be mistaken for a marker, and both round-trip exactly.

Prefix sums of token counts split a conversation into spans of whole turns. Each window starts
with the conversation's system turn, repeats the last few turns before its span as history, and
then adds as many new turns as fit. The loss mask covers only the text of new assistant turns,
so each is a training target once. Everything is implemented with Spark SQL expressions.

Long conversations are partitioned across tasks in overlapping segments. The start of a segment's
first window depends on all earlier windows, and is computed from token counts by pointer doubling.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from pesoledger.operators.numbering import add_row_numbers_by_group
from pesoledger.operators.skew import join_parent
from pesoledger.sources.scratch import materialise

START, END = "<|im_start|>", "<|im_end|>"

# Per-turn overhead: two markers, the role and two newlines.
TOKENS_PER_TURN = 5


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the token count and repeated history of a window.

    ``segment_turns`` only controls how long conversations are partitioned, not the output windows.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 1024

    def __post_init__(self) -> None:
        if self.tokens < 1 or self.history_turns < 0:
            raise ValueError(f"cannot cut windows with {self}")

    @property
    def most_turns(self) -> int:
        """Upper bound on the number of new turns in a window."""
        return self.tokens // TOKENS_PER_TURN + 2

    @property
    def segment_length(self) -> int:
        return max(self.segment_turns, self.most_turns)


def token_upper_bound() -> Column:
    """Return the UTF-8 byte length of a row's encoded role and escaped text.

    Every token in a byte-level or byte-fallback vocabulary covers at least one byte, so this is an
    upper bound on the token count for such tokenizers, provided each marker is a single token.
    """
    rendered = concat_ws("", url_encode("role"), escape_markers(col("text")))
    return octet_length(rendered)


def escape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def build_chat_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per window.

    ``tokens`` is each row's token count. The default, ``token_upper_bound``, is safe for common
    tokenizers; exact counts fit two to four times as much into each window. Output columns:

    - ``conv_id`` and ``first_turn`` (1-based position of the first new turn), which orders windows;
    - ``text`` and ``loss_spans``, each span a 0-based ``start`` and a ``length`` in code points;
    - ``repeated_turns`` (number of leading turns from earlier windows) and ``new_turns``;
    - ``n_tokens`` and ``over_budget``, set when one turn plus the system turn exceeds the budget.
      Such turns are not truncated.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Rows are ordered by turn (nulls last), role and text; duplicates count as separate turns. Only a
    conversation's first turn can be its system turn.
    """
    df = _normalize_turns(turns, token_upper_bound() if tokens is None else tokens)
    segments = _build_segments(df, budget)
    first_start = when(col("segment") == 0, 1)
    long_keys = df.groupBy("key").count().filter(col("count") > budget.segment_length)
    if not long_keys.isEmpty():
        long_df = join_parent(
            df, materialise(long_keys), "key", "left_semi", spread_by=["turn"]
        )
        window_starts = _find_first_window_starts(
            _build_segments(long_df, budget), budget
        )
        segments = segments.join(window_starts, ["key", "segment"], "left")
        first_start = coalesce(first_start, "entry")
    with_starts = segments.withColumn("entry", first_start).filter(
        col("entry").isNotNull()
    )
    return _written(_build_window_spans(with_starts, budget), budget)


def parse_turns(window: Column) -> Column:
    """Parse a window's text into turns with their original ``role`` and ``text``."""

    def parse(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = turn.substr(
            F.length(role) + 2, F.length(turn) - F.length(role) - len(END) - 2
        )
        return struct(
            url_decode(role).alias("role"), unescape_markers(body).alias("text")
        )

    return transform(
        F.filter(split(window, rf"\Q{START}\E"), lambda turn: turn != ""), parse
    )


def extract_targets(window: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape_markers(window.substr(span["start"] + 1, span["length"])),
    )


def _normalize_turns(turns: DataFrame, tokens: Column) -> DataFrame:
    return turns.select(
        concat_ws("", col("conv_id").isNull().cast("int"), "conv_id").alias("key"),
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        (greatest(tokens, lit(0)).cast("long") + TOKENS_PER_TURN).alias("tokens"),
    )


def _number_turns(df: DataFrame) -> DataFrame:
    """Add each turn's position (``place``), rendered text (``written``) and ``header`` length."""
    order = [col("turn").asc_nulls_last(), col("role"), col("text"), col("tokens")]
    header = concat(lit(START), url_encode("role"), lit("\n"))
    rendered = concat(header, escape_markers(col("text")), lit(f"{END}\n"))
    return add_row_numbers_by_group(df, "key", order, "place").withColumns(
        {"header": F.length(header), "written": rendered}
    )


def _build_segments(df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Group ``turns`` into bounded segments with prefix sums and the conversation's system turn.

    A segment owns the index range [``own_from``, ``own_until``) and also includes any neighbouring
    turns that a window starting in that range may need. For each turn, ``openings`` gives the index
    at which history starts if that turn is a window's first new turn.
    """
    numbered = _number_turns(df)
    is_system = (col("place") == 1) & (col("role") == "system")
    system_turns = numbered.filter(is_system).select(
        "key", col("written").alias("system"), col("tokens").alias("system_tokens")
    )
    first_segment, owner_segment, last_segment = (
        _segment_index(greatest(col("place") + shift, lit(1)), budget)
        for shift in (-budget.most_turns, 0, budget.history_turns)
    )
    # Every window already reserves tokens for the system turn, so avoid counting them twice.
    assigned = numbered.withColumn(
        "tokens", when(is_system, 0).otherwise(col("tokens"))
    )
    assigned = assigned.withColumn(
        "segment", explode(sequence(first_segment, last_segment))
    )
    preceding_rows = (
        Window.partitionBy("key", "segment")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prefix_sums = assigned.withColumns(
        {
            "tokens_before": zeroifnull(F.sum("tokens").over(preceding_rows)),
            "chars_before": zeroifnull(F.sum(F.length("written")).over(preceding_rows)),
        }
    )
    turn = struct(
        "place", "role", "header", "written", "tokens", "tokens_before", "chars_before"
    )
    segments = (
        with_prefix_sums.groupBy("key", "segment", "conv_id")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            count_if(owner_segment < col("segment")).cast("int").alias("own_from"),
            count_if(owner_segment <= col("segment")).cast("int").alias("own_until"),
        )
        .filter(col("own_from") < col("own_until"))
    )

    def find_history_start(turn: Column, index: Column) -> Column:
        available = least(
            lit(budget.history_tokens), _available_tokens(budget) - turn["tokens"]
        )
        candidates = sequence(greatest(index - budget.history_turns, lit(0)), index)
        limit = greatest(available, lit(0))
        return F.filter(
            candidates, lambda i: turn["tokens_before"] - _tokens_before(i) <= limit
        )[0]

    return (
        join_parent(
            segments, system_turns, "key", "left", spread_by=["segment"], keys_like=df
        )
        .fillna({"system": "", "system_tokens": 0})
        .withColumn("openings", transform("turns", find_history_start))
    )


def _segment_index(position: Column, budget: WindowBudget) -> Column:
    return floor((position - 1) / budget.segment_length)


def _available_tokens(budget: WindowBudget) -> Column:
    return budget.tokens - col("system_tokens")


def _tokens_before(index: Column) -> Column:
    return col("turns")[index]["tokens_before"]


def _exceeds_budget(start: Column, index: Column, budget: WindowBudget) -> Column:
    """Check if a turn overflows a window from ``start`` that already has a new non-system turn."""
    needed = (
        _tokens_before(index)
        + col("turns")[index]["tokens"]
        - _tokens_before(col("openings")[start])
    )
    return (needed > _available_tokens(budget)) & (
        _tokens_before(index) > _tokens_before(start)
    )


def _find_first_window_starts(segments: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return the position of the first window that starts in each segment, if any.

    Each turn points to where the next window would start if a window started at that turn. Each
    iteration follows the pointers from the known starts, then doubles their jump distance.
    """
    turns = col("turns")
    steps = lit([2**power for power in range(budget.most_turns.bit_length(), -1, -1)])

    def to_pointer(start: Column) -> Column:
        def advance(last: Column, step: Column) -> Column:
            fits = when(
                last + step < size(turns), ~_exceeds_budget(start, last + step, budget)
            )
            return when(fits, last + step).otherwise(last)

        next_turn = get(turns, aggregate(steps, start, advance) + 1)
        return struct(
            turns[start]["place"].alias("place"), next_turn["place"].alias("next")
        )

    owned = sequence("own_from", col("own_until") - 1)
    pointers = materialise(
        segments.select("key", inline(transform(owned, to_pointer))).dropna()
    )
    starts = pointers.filter(col("place") == 1).drop("next")
    while not pointers.isEmpty():
        new_starts = starts.join(pointers, ["key", "place"]).select("key", "next")
        doubled = pointers.join(pointers.toDF("key", "next", "later"), ["key", "next"])
        starts = materialise(starts.union(new_starts))
        pointers = materialise(
            doubled.select("key", "place", col("later").alias("next"))
        )
    segment = _segment_index(col("place"), budget).alias("segment")
    return starts.groupBy("key", segment).agg(F.min("place").alias("entry"))


def _build_window_spans(segments: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per window with its turns (``shown``) and ``history`` turn count."""
    turns, starts = col("turns"), col("starts")

    def accumulate_starts(acc: Column, index: Column) -> Column:
        starts_window = _exceeds_budget(element_at(acc, -1), index, budget)
        return when(starts_window, array_append(acc, index)).otherwise(acc)

    def build_span(start: Column, index: Column) -> Column:
        first = col("openings")[start]
        stop = coalesce(get(starts, index + 1), size(turns))
        window_turns = F.slice(turns, first + 1, stop - first)
        return struct(window_turns.alias("shown"), (start - first).alias("history"))

    offset = (col("entry") - turns[0]["place"]).cast("int")
    splits = aggregate(
        sequence(offset, size(turns) - 1), array(offset), accumulate_starts
    )
    owned_starts = F.filter(starts, lambda start: start < col("own_until"))
    return segments.withColumn("starts", splits).select(
        "conv_id",
        "system",
        "system_tokens",
        inline(transform(owned_starts, build_span)),
    )


def _written(spans: DataFrame, budget: WindowBudget) -> DataFrame:
    turns = col("shown")
    history_count = col("history")
    first, last = turns[0], element_at(turns, -1)
    system = when(first["place"] > 1, col("system")).otherwise("")

    def build_loss_span(turn: Column) -> Column:
        start = (
            F.length(system)
            + turn["chars_before"]
            - first["chars_before"]
            + turn["header"]
        )
        length = F.length(turn["written"]) - turn["header"] - len(END) - 1
        return struct(start.cast("int").alias("start"), length.alias("length"))

    targets = F.filter(
        turns, lambda turn, i: (i >= history_count) & (turn["role"] == "assistant")
    )
    span_tokens = last["tokens_before"] + last["tokens"] - first["tokens_before"]
    tokens = col("system_tokens") + span_tokens
    return spans.select(
        "conv_id",
        turns[history_count]["place"].alias("first_turn"),
        concat_ws("", system, turns["written"]).alias("text"),
        transform(targets, build_loss_span).alias("loss_spans"),
        (history_count + (system != "").cast("int")).alias("repeated_turns"),
        (size(turns) - history_count).alias("new_turns"),
        tokens.alias("n_tokens"),
        (tokens > budget.tokens).alias("over_budget"),
    )
