"""Chat transcripts as single training strings with a loss mask.

A message holds typed content parts.  Each part type has its own rendering: text
is written out with control strings escaped, while images, audio and documents
become numbered placeholders whose attachment and token count are recorded.  The
result of a conversation is one string and the spans of it that are learnt.

Everything is built from column functions: parts become rows, a running sum over
the conversation gives each part its place in the string, and one grouping on the
same key joins them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, PART, END = "<|turn|>", "<|body|>", "<|part|>", "<|end|>"

PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

IMAGE_PATCH = 28  # pixels along a side that make one token
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 512


def escape(text: Column) -> Column:
    """Make ``text`` free of control strings: a backslash goes between ``<`` and ``|``, or one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _part_tokens(part: Column) -> Column:
    """Tokens that an attachment expands to; missing measures count as the least, one token."""
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    tokens = (
        F.when(part["type"] == "image", patches)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(part["type"] == "document", part["pages"].cast("bigint") * DOCUMENT_TOKENS_PER_PAGE)
    )
    return F.greatest(tokens, F.lit(1).cast("bigint"))


def text_part(text: Column) -> Column:
    """Content that consists of one text part."""
    return F.array(
        F.struct(
            F.lit("text").alias("type"),
            text.alias("text"),
            F.lit(None).cast("string").alias("uri"),
            F.lit(None).cast("int").alias("width"),
            F.lit(None).cast("int").alias("height"),
            F.lit(None).cast("double").alias("seconds"),
            F.lit(None).cast("int").alias("pages"),
        )
    ).cast(f"array<{PART_TYPE}>")


def format_chats(
    messages: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    content_col: str = "content",
    learn_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans`` and ``attachments``.

    ``content_col`` is an array of :data:`PART_TYPE`.  ``loss_spans`` are the
    (start, length) of the texts of ``learn_role`` in code points of ``formatted``.
    ``attachments`` lists (position, type, uri, tokens) in order of appearance.

    Turns go by number, then role and content; null numbers come first and repeated
    rows stay.  Null roles, texts and contents are empty; a part of an unknown type is
    read as text.  Null ids form one conversation.  Other columns are not read.
    """
    turns = messages.select(
        F.col(id_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.col(content_col).cast(f"array<{PART_TYPE}>").alias("content"),
    )
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("turn", "role", "content")
    turns = turns.withColumn("message", F.row_number().over(in_order))
    parts = turns.select(
        "conv_id", "message", "role", F.size("content").alias("n_parts"),
        F.posexplode_outer("content").alias("part_no", "part"),
    )
    part = F.col("part")
    attached = F.coalesce(part["type"].isin("image", "audio", "document"), F.lit(False))
    upto = conversation.orderBy("message", "part_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.coalesce(F.col("part_no") == 0, F.lit(True))
    last = F.coalesce(F.col("part_no") == F.col("n_parts") - 1, F.lit(True))
    parts = parts.select(
        "conv_id", "message", "part_no", part, attached.alias("attached"),
        F.sum(attached.cast("int")).over(upto).alias("attachment"),
        F.when(first, F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))).otherwise(PART).alias("before"),
        F.when(last, F.lit(END)).otherwise("").alias("after"),
        ((F.col("role") == learn_role) & ~attached).alias("learnt"),
    )
    placeholder = F.concat(F.lit("<|"), part["type"], F.lit(":"), F.col("attachment"), F.lit("|>"))
    parts = parts.withColumn(
        "body", F.when(F.col("attached"), placeholder).otherwise(escape(F.coalesce(part["text"], F.lit(""))))
    )
    written = F.length("before") + F.length("body") + F.length("after")
    parts = parts.withColumn("stop", F.sum(written.cast("bigint")).over(upto))
    place = F.struct(
        "message", "part_no", F.concat("before", "body", "after").alias("written"), "learnt", "attached",
        (F.col("stop") - F.length("after") - F.length("body")).alias("start"),
        F.length("body").cast("bigint").alias("length"),
        part["type"].alias("type"), part["uri"].alias("uri"), _part_tokens(part).alias("tokens"), "attachment",
    )
    joined = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(place)).alias("all"))
    return joined.select(
        "conv_id",
        F.array_join(F.transform("all", lambda p: p["written"]), "").alias("formatted"),
        F.transform(
            F.filter("all", lambda p: p["learnt"]), lambda p: F.struct(p["start"], p["length"])
        ).alias("loss_spans"),
        F.transform(
            F.filter("all", lambda p: p["attached"]),
            lambda p: F.struct(p["attachment"].alias("position"), p["type"], p["uri"], p["tokens"]),
        ).alias("attachments"),
    )


def parse_turns(formatted: Column) -> Column:
    """The (role, text) of every turn, read back from a formatted string; placeholders stay as they are."""
    turns = F.split(formatted, r"<\|end\|>")

    def read(turn: Column) -> Column:
        halves = F.split(turn, r"<\|body\|>")
        texts = F.transform(F.split(halves[1], r"<\|part\|>"), unescape)
        return F.struct(
            unescape(F.substring(halves[0], len(TURN) + 1, 1 << 30)).alias("role"),
            F.array_join(texts, "").alias("text"),
        )

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))),
        ),
        "",
    )
