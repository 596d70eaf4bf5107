"""Convert a chat service's event log into training text with a loss mask.

Each event has ``conv_id``, ``turn`` (the message's position in its conversation), ``seq`` (the
event's sequence number in the log), ``kind``, ``role`` and ``text``. The event kinds are:

- ``message`` creates a message with its full text or first chunk;
- ``delta`` appends streamed text;
- ``edit`` and ``regenerate`` reset the message to the event's text;
- ``delete`` removes the message until a later event resets it.

Turns are rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent special token injection,
roles and texts are escaped with a backslash between ``<`` and a following ``|`` or backslash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from grantlake.llm.columns import null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
EVENT_KINDS = ("message", "edit", "regenerate", "delete", "delta")


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log into final messages: ``conv_id``, ``turn``, ``role`` and ``text``.

    Events are partitioned by both conversation and turn, so a long conversation can't overload a
    task. Superseded events are dropped before the rest are sorted and concatenated.

    Duplicate events are applied once. Ties on ``seq`` are broken in ``EVENT_KINDS`` order. Each
    message takes its latest non-null role, defaulting to an empty string. Null text is treated as
    empty; null keys are valid and sort first. Unknown event kinds and extra columns are ignored.
    Text is never truncated, and an empty log yields no messages.
    """
    kind_no = array_position(lit(list(EVENT_KINDS)), col("kind"))
    sort_key = struct(
        "seq", kind_no.alias("kind_no"), xxhash64(null_to_empty("text")).alias("tie")
    )
    valid_events = events.filter(kind_no > 0).select(
        "conv_id",
        "turn",
        "kind",
        "role",
        null_to_empty("text").alias("text"),
        sort_key.alias("place"),
    )

    message_window = Window.partitionBy("conv_id", "turn")
    reset_event = when(col("kind") != "delta", struct("place", "kind"))
    role_update = when(col("role").isNotNull(), struct("place", "role"))
    chunks = sort_array(collect_set(struct("place", "text")))
    return (
        valid_events.withColumn("restart", F.max(reset_event).over(message_window))
        .withColumn("role", F.max(role_update).over(message_window))
        .filter(
            "restart IS NULL OR (restart.kind != 'delete' AND place >= restart.place)"
        )
        .groupBy("conv_id", "turn", null_to_empty("role.role").alias("role"))
        .agg(array_join(chunks.text, "").alias("text"))
    )


def render_conversations(
    messages: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_turn_end: bool = False,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render replayed messages as training text with a loss mask.

    Returns ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss_spans``. Each loss span is
    the ``start`` and ``length``, in code points, of a message text from one of ``trained_roles``.
    A conversation is one row unless its turns exceed ``turns_per_part``, in which case it is split
    into parts to avoid oversized rows.
    """
    header = concat(lit(TURN_START), _escape_role(col("role")), lit("\n"))
    turns = messages.select(
        "conv_id",
        greatest(floor(col("turn") / turns_per_part), lit(0)).alias("part"),
        "turn",
        concat(header, escape(null_to_empty("text")), lit(f"{TURN_END}\n")).alias(
            "rendered"
        ),
        when(col("role").isin(list(trained_roles)), F.length(header)).alias(
            "untrained"
        ),
    )

    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "rendered")
    length = F.length("rendered")
    offset = (
        F.sum(length).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - length
    )
    suffix_length = 1 if train_on_turn_end else 1 + len(TURN_END)
    span = struct(
        (offset + col("untrained")).cast("int").alias("start"),
        (length - col("untrained") - suffix_length).alias("length"),
    )
    return (
        turns.withColumn("span", when(col("untrained").isNotNull(), span))
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list(struct("turn", "rendered", "span"))).alias("turns")
        )
        .select(
            "conv_id",
            "part",
            size("turns").alias("n_turns"),
            array_join("turns.rendered", "").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse rendered text back into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = substr(turn, F.length(role) + 2)
        return struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    bodies = regexp_extract_all(
        formatted, lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E\n")
    )
    return transform(bodies, parse_turn)


def extract_loss_span_texts(
    formatted: Column | str, loss_spans: Column | str
) -> Column:
    """Return the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span.start + 1, span["length"])),
    )


def escape(text: Column) -> Column:
    """Escape any sequence that could start a special token."""
    return regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


def _escape_role(role: Column) -> Column:
    """Escape a role, encoding newlines (the role delimiter) as a sequence ``escape`` never emits."""
    return replace(escape(null_to_empty(role)), lit("\n"), lit("<\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(replace(role, lit("<\\n"), lit("\n")))
