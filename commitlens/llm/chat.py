"""Chat formatting: rebuild conversations from an event log and render them.

A chat service logs events, not messages: a message may arrive as streamed
deltas, be edited later, or be regenerated. ``fold_events`` replays each log
in sequence order and leaves the final messages; ``render`` writes one
training text per conversation with a loss mask over the assistant's words;
``read_back`` recovers the turns from that text.

Template, per turn::

    <|turn|>ROLE\\nTEXT<|end|>

Control strings inside a role or text (``<|``, ``<s>``, ``</s>``, ``[INST]``,
``[/INST]``) get a backslash after their first character, so a user can
neither close a turn nor inject one. Strings that already look escaped get one
more backslash, which makes the escape exactly reversible.

Everything here is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, END = "<|turn|>", "<|end|>"

#: What follows the first character of a control string.
_TAIL = r"(?=\||/?s>|/?INST\])"
_ESCAPE = (r"([<\[])(\\*)" + _TAIL, r"$1\\$2")
_UNESCAPE = (r"([<\[])\\(\\*)" + _TAIL, r"$1$2")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPE[0]), F.lit(_ESCAPE[1]))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_UNESCAPE[0]), F.lit(_UNESCAPE[1]))


def message_events(conversations: DataFrame) -> DataFrame:
    """Stored messages as an event log: one delta for each row.

    ``conversations`` has ``conv_id, turn, role, text``. Repeated rows are
    messages of their own, told apart by a copy number within the turn.
    """
    same_turn = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    turn = F.struct("turn", F.row_number().over(same_turn).alias("copy"))
    return conversations.repartition("conv_id").select(
        "conv_id", turn.alias("seq"), turn.alias("turn"), F.lit("delta").alias("kind"), "role", "text"
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation log: ``conv_id, turn, role, text``.

    ``events`` has ``conv_id``, ``seq`` (order of arrival), ``turn`` (the
    message an event is about), ``kind``, ``role`` and ``text``. Kinds:
    ``delta`` appends text to the message, ``edit`` replaces its text so far,
    ``regenerate`` discards the message and all later turns, which deltas then
    write again. Unknown or NULL kinds count as ``delta``.

    NULL text is empty. Events with equal ``seq`` are ordered by kind, role
    and text; an exact repeat of an event, as a log that delivers at least once
    may hold, counts once. The role is that of a message's last event. Logs are
    partitioned by conversation once and every step keeps that partitioning.
    """
    kind = F.coalesce("kind", F.lit("delta"))
    restart = F.when(kind == "regenerate", F.col("turn"))
    later = Window.partitionBy("conv_id").orderBy(F.col("seq").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    live = events.select(
        "conv_id",
        "turn",
        F.struct("seq", kind.alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text")).alias("event"),
        F.min(restart).over(later).alias("restarted"),
    ).where((F.col("event.kind") != "regenerate") & ~F.coalesce(F.col("restarted") <= F.col("turn"), F.lit(False)))
    text = F.aggregate(
        "log",
        F.lit(""),
        lambda so_far, e: F.when(e["kind"] == "edit", e["text"]).otherwise(F.concat(so_far, e["text"])),
    )
    return (
        live.groupBy("conv_id", "turn")
        .agg(F.array_sort(F.collect_set("event")).alias("log"))
        .select("conv_id", "turn", F.element_at("log", -1)["role"].alias("role"), text.alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id, formatted, loss_mask``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn`` (NULL first), then role and text, and repeated turns
    all stay. NULL roles and texts are empty; a line break in a role becomes a
    space. Messages are escaped before they
    are gathered; a conversation is one training text, so it is the unit that
    must fit in memory.

    ``loss_mask`` has an entry per turn, in order: ``skip`` code points
    without loss, then ``keep`` code points with loss, followed by the turn's
    end mark without loss.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(TURN), escape(F.regexp_replace(role, "\n", " ")), F.lit("\n"))
    body = escape(text)
    learned = role == "assistant"
    turn = F.struct(
        F.col("turn"),
        role.alias("role"),
        text.alias("raw"),
        F.concat(head, body, F.lit(END)).alias("segment"),
        (F.length(head) + F.when(learned, 0).otherwise(F.length(body))).alias("skip"),
        F.when(learned, F.length(body)).otherwise(0).alias("keep"),
    )
    return (
        messages.select("conv_id", turn.alias("t"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("t")).alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.col("turns.segment"), "").alias("formatted"),
            F.transform("turns", lambda t: F.struct(t["skip"], t["keep"])).alias("loss_mask"),
        )
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned text, parsed from rendered texts alone.

    Adds ``turns`` (array of ``role, text``) and ``learned`` (the unescaped
    text under the loss mask, per turn) to ``formatted`` and ``loss_mask``.
    """
    segments = F.split("formatted", r"<\|end\|>")
    segments = F.slice(segments, F.lit(1), F.size(segments) - 1)
    content = lambda s: F.substring(s, F.lit(len(TURN) + 1), F.length(s))
    return formatted.withColumn("_segments", segments).select(
        *formatted.columns,
        F.transform(
            "_segments",
            lambda s: F.struct(
                unescape(F.substring_index(content(s), "\n", 1)).alias("role"),
                unescape(F.substring(s, F.instr(s, "\n") + 1, F.length(s))).alias("text"),
            ),
        ).alias("turns"),
        F.zip_with(
            "_segments", "loss_mask", lambda s, m: unescape(F.substring(s, m["skip"] + 1, m["keep"]))
        ).alias("learned"),
    )


def digest(formatted: DataFrame) -> DataFrame:
    """Check sums of rendered conversations, taken from what ``read_back`` finds."""
    parsed = read_back(formatted)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
