"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one message::

    <turn>user<text>Hello<next>Anyone there?</turn>
    <turn>assistant<text>Yes &amp; no.</turn>

Every marker starts with ``<``, and that character and ``&`` are escaped in roles and texts. Text
therefore cannot inject a turn, and ``parse_turns`` recovers the original turns exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    isnull,
    length,
    lit,
    replace,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from wickwork.sources.folders import materialize

OPEN = "<turn>"
TEXT = "<text>"
NEXT = "<next>"
CLOSE = "</turn>\n"

# DuckDB reference query for ``digest_conversations``, run against the source table ``turns``.
DIGESTS_SQL = """
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM turns
), cut AS (
    SELECT *, (rank() OVER (PARTITION BY conv_id ORDER BY turn // 256) - 1) // 256 AS segment
    FROM filled
), marked AS (
    SELECT *, role = lag(role) OVER (PARTITION BY conv_id, segment ORDER BY turn, role, text)
           AS continues, if(role = 'assistant', text, '') AS loss
    FROM cut
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text))
           AS turns_sha256,
       sum(length(loss))::BIGINT AS loss_chars,
       sha256(string_agg(loss, '' ORDER BY turn, role, text)) AS loss_sha256,
       sum(length(replace(replace(if(continues, '', role) || text, '&', '&amp;'), '<', '&lt;'))
           + length(if(continues, '<next>', '<turn><text></turn>' || chr(10))))::BIGINT
           AS formatted_chars
FROM marked GROUP BY conv_id
"""

_MESSAGES_TYPE = "array<struct<role:string,parts:array<string>>>"
_SPANS_TYPE = "array<struct<start:int,length:int>>"


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", segment_turns: int = 256
) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) as (conv_id, segment, formatted, loss_spans).

    ``loss_spans`` gives the zero-based start and the length, in code points, of each text from
    ``trained_role``. A conversation of up to ``segment_turns`` turns is one row, regardless of turn
    numbering. Longer ones are split into segments of about that many turns, so a very long
    conversation is distributed across many rows and tasks.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input gives empty output. Turns with the same number stay
    in one segment, so renumber them if very many share a number.
    """
    role, text = (coalesce(col(name), lit("")).alias(name) for name in ("role", "text"))
    normalized = turns.select("conv_id", col("turn").cast("long"), role, text)
    sortable = struct(isnull("turn"), "turn", "role", "text")
    return (
        _with_segments(normalized, segment_turns)
        .select("conv_id", "segment", sortable.alias("row"))
        # collect_list does not reduce the data, so map-side aggregation would only add a sort.
        .repartition("conv_id", "segment")
        .groupBy("conv_id", "segment")
        .agg(_merge_roles(array_sort(collect_list("row"))).alias("messages"))
        .select(
            "conv_id",
            "segment",
            array_join(transform("messages", _render_message), "").alias("formatted"),
            _loss_spans(col("messages"), trained_role).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of the original (role, text) turns."""

    def parse_message(message: Column) -> Column:
        role = _unescape(substring_index(message, TEXT, 1))
        body = substring_index(substring_index(message, TEXT, -1), CLOSE, 1)
        return transform(
            split(body, NEXT),
            lambda part: struct(role.alias("role"), _unescape(part).alias("text")),
        )

    return flatten(transform(array_remove(split(formatted, OPEN), ""), parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by the loss spans."""
    parts = transform(
        loss_spans, lambda span: formatted.substr(span.start + 1, span.length)
    )
    return _unescape(array_join(parts, ""))


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests from formatted segments, one row per conversation.

    Partial digests cannot be merged, so unlike formatting, this audit requires the text of each
    conversation to fit into a single value.
    """
    formatted = col("formatted")
    lines = transform(
        parse_turns(formatted),
        lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n")),
    )
    content = struct(
        "segment",
        lines.alias("lines"),
        extract_loss_text(formatted, col("loss_spans")).alias("loss"),
    )
    conversations = segments.groupBy("conv_id").agg(
        array_sort(collect_list(content)).alias("content"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )
    all_lines = flatten("content.lines")
    loss_text = array_join("content.loss", "")
    return conversations.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _with_segments(turns: DataFrame, size: int) -> DataFrame:
    """Bucket turn numbers into ranges of ``size``; assign buckets to segments by running count."""
    key = struct("conv_id", expr(f"turn div {size:d}").alias("numbers"))
    turns = turns.withColumn("key", key)
    window = Window.partitionBy("key.conv_id").orderBy(asc_nulls_last("key.numbers"))
    segment = floor((F.sum("count").over(window) - col("count")) / size)
    buckets = turns.groupBy("key").count().select("key", segment.alias("segment"))
    # Only long conversations have extra segments. Materializing gives Spark the lookup's size, and
    # while that is within the broadcast threshold this join does not shuffle any text.
    segment_lookup = materialize(buckets.filter("segment > 0"), lasting=True)
    return turns.join(segment_lookup, "key", "left").withColumn(
        "segment", zeroifnull("segment")
    )


def _escape(text: Column) -> Column:
    return replace(replace(text, lit("&"), lit("&amp;")), lit("<"), lit("&lt;"))


def _unescape(text: Column) -> Column:
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def _merge_roles(turns: Column) -> Column:
    """Merge sorted turns into escaped messages, one per consecutive run of the same role."""

    def add_turn(messages: Column, turn: Column) -> Column:
        role = _escape(turn.role)
        parts = array(_escape(turn.text))
        last = try_element_at(messages, lit(-1))
        merged = array_append(
            F.slice(messages, 1, F.size(messages) - 1),
            last.withField("parts", concat(last.parts, parts)),
        )
        appended = array_append(
            messages, struct(role.alias("role"), parts.alias("parts"))
        )
        return when(last.role == role, merged).otherwise(appended)

    return aggregate(turns, array().cast(_MESSAGES_TYPE), add_turn)


def _render_message(message: Column) -> Column:
    body = array_join(message.parts, NEXT)
    return concat(lit(OPEN), message.role, lit(TEXT), body, lit(CLOSE))


def _loss_spans(messages: Column, trained_role: str) -> Column:
    """Compute the (start, length) of each ``trained_role`` text in the rendered messages."""

    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def scan_message(state: Column, message: Column) -> Column:
        def scan_part(acc: Column, part: Column) -> Column:
            span = struct(acc.position.alias("start"), length(part).alias("length"))
            spans = when(is_trained, array_append(acc.spans, span)).otherwise(acc.spans)
            return make_state(acc.position + length(part) + len(NEXT), spans)

        is_trained = message.role == _escape(lit(trained_role))
        body_state = make_state(
            state.position + len(OPEN + TEXT) + length(message.role), state.spans
        )
        return aggregate(
            message.parts,
            body_state,
            scan_part,
            lambda acc: make_state(acc.position - len(NEXT) + len(CLOSE), acc.spans),
        )

    initial_state = make_state(lit(0), array().cast(_SPANS_TYPE))
    return aggregate(messages, initial_state, scan_message, lambda state: state.spans)
