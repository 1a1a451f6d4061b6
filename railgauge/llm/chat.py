"""Format conversations as training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role are merged into a message, which is rendered as::

    <turn>ROLE<text>FIRST TURN<text>SECOND TURN</turn>

followed by a newline. Any of the three control tokens inside a role or text is escaped by adding a
backslash after its ``<``, even if backslashes are already there. Content therefore cannot open or
close a turn, and the original turns can always be recovered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    floor,
    get,
    isnull,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from railgauge.llm.frames import let

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}", "<")


def _fold(
    items: Column, identity: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Aggregate an array with an associative ``combine``, in chunks of about sqrt(n) elements.

    Each step copies the accumulator, so a single fold over the array would take quadratic time.
    """

    def fold_chunks(array: Column) -> Column:
        chunk_size = (sqrt(size(array)) + 1).cast("int")
        starts = sequence(lit(1), size(array) + 1, chunk_size)
        partials = transform(
            starts,
            lambda start: aggregate(
                F.slice(array, start, chunk_size), identity, combine
            ),
        )
        return aggregate(partials, identity, combine)

    return let(items, fold_chunks)


def _message(role: Column, texts: Column) -> Column:
    return F.array(struct(role.alias("role"), texts.alias("texts")))


def _merge_turns(turns: Column) -> Column:
    def combine(left: Column, right: Column) -> Column:
        last = try_element_at(left, lit(-1))
        first = get(right, 0)
        merged = concat(
            F.slice(left, 1, size(left) - 1),
            _message(last["role"], concat(last["texts"], first["texts"])),
            F.slice(right, 2, size(right)),
        )
        return when(last["role"] == first["role"], merged).otherwise(
            concat(left, right)
        )

    turn_messages = transform(
        turns, lambda turn: _message(turn["role"], F.array(turn["text"]))
    )
    return _fold(turn_messages, F.array().cast(_MESSAGES_TYPE), combine)


def _fragments(messages: Column, loss_roles: Sequence[str]) -> Column:
    """Render messages as ``text`` fragments, with ``loss`` flagging those in the loss mask."""

    def make_fragment(text: Column, loss: Column | bool = False) -> Column:
        return F.array(struct(text.alias("text"), lit(loss).alias("loss")))

    def render(message: Column) -> Column:
        loss = message["role"].isin(*loss_roles)
        turns = transform(
            message["texts"],
            lambda text: concat(
                make_fragment(lit(_TEXT)), make_fragment(escape(text), loss)
            ),
        )
        header = make_fragment(concat(lit(_OPEN), escape(message["role"])))
        return concat(header, flatten(turns), make_fragment(lit(_CLOSE)))

    return flatten(transform(messages, render))


def _loss_spans(fragments: Column) -> Column:
    empty_spans = F.array().cast(_SPANS_TYPE)

    def make_span(start: Column, length: Column) -> Column:
        return struct(start.alias("start"), length.alias("length"))

    def make_state(length: Column, spans: Column) -> Column:
        return struct(length.alias("length"), spans.alias("spans"))

    def to_state(fragment: Column) -> Column:
        length = F.length(fragment["text"])
        spans = F.array(make_span(lit(0), length))
        return make_state(length, when(fragment["loss"], spans).otherwise(empty_spans))

    def combine(left: Column, right: Column) -> Column:
        offset = left["length"]
        shifted = transform(
            right["spans"],
            lambda span: make_span(span["start"] + offset, span["length"]),
        )
        return make_state(offset + right["length"], concat(left["spans"], shifted))

    return _fold(
        transform(fragments, to_state), make_state(lit(0), empty_spans), combine
    )["spans"]


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, n_turns, n_messages, text, loss_spans``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of the text of
    each turn whose role is in ``loss_roles``. Control tokens are excluded.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty. Rows with a null ``conv_id`` form one
    conversation. Empty input yields no rows, and other columns are ignored.

    Each conversation is collected into a single value, so it must fit in memory. For larger ones,
    pass ``turns_per_segment``: each range of that many turn numbers becomes a separate row,
    identified by ``segment``, and a conversation's segments are distributed across tasks.
    """
    group_keys = [col("conv_id")]
    if turns_per_segment:
        group_keys.append(floor(col("turn") / turns_per_segment).alias("segment"))
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    fragments = col("fragments")
    return (
        turns.groupBy(*group_keys)
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .withColumn("messages", _merge_turns(col("turns")))
        .withColumn("fragments", _fragments(col("messages"), loss_roles))
        .withColumns(
            {
                "n_turns": size("turns").cast("long"),
                "n_messages": size("messages").cast("long"),
                "text": array_join(fragments["text"], ""),
                "loss_spans": _loss_spans(fragments),
            }
        )
        .drop("turns", "messages", "fragments")
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each original turn."""

    def parse_message(parts: Column) -> Column:
        role = unescape(substr(parts[0], lit(len(_OPEN) + 1)))
        return transform(
            F.slice(parts, 2, size(parts)),
            lambda part: struct(role.alias("role"), unescape(part).alias("text")),
        )

    messages = transform(split(text, _CLOSE), lambda message: split(message, _TEXT))
    return flatten(transform(messages, parse_message))


def masked_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span.

    Spans are sliced from UTF-32, whose fixed width avoids scanning the preceding text. Each is
    decoded with the preceding character, so its first character is never read as a byte order mark.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        prefixed_bytes = substr(utf32, 4 * span["start"] - 3, 4 * span["length"] + 4)
        return unescape(substr(decode(prefixed_bytes, "UTF-32"), lit(2)))

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
    )
