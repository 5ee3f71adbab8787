"""Chat formatting: conversations with typed content parts become one training string each.

A message holds parts of kind ``text``, ``image``, ``audio`` or ``document``. A
visitor turns every part, in order, into text: a text part is escaped, any other
part becomes a placeholder such as ``<image>``, and its reference and the number of
tokens that the placeholder stands for are recorded beside the string.

Each turn reads ``<turn>role<says>content</turn>``. Control strings start with
``<`` or ``[`` in this and the other common templates, so escaping writes a
backslash after every ``<``, ``[`` and backslash of a text. No control string is
left inside a text, and removing those backslashes gives the text back.

The loss mask is a list with one ``(lead, loss, tail)`` per turn: code points
before the trained text, the trained text itself (none but for the assistant), and
code points after it. Their sum is the length of the string.

Defined results for odd input: a null text is empty, a null role is an empty role,
turns that share a number are ordered by role and content, repeated rows are
separate turns, and an unknown part kind keeps its name as the placeholder. A
conversation is one string and so one row, however many turns it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"
PART = "struct<kind:string,text:string,ref:string,tokens:long>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a message."""
    part = F.struct(
        F.lit("text").alias("kind"), text.alias("text"),
        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("tokens"),
    )
    return F.array(part).cast(f"array<{PART}>")


def _visit(part: Column) -> Column:
    """One part as it stands in the string."""
    return F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<"), escape(F.coalesce(part["kind"], F.lit("part"))), F.lit(">"))
    )


def format_conversations(
    messages: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts"
) -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_mask``, ``attachments``, ``media_tokens``, ``n_turns``."""
    speaker = F.coalesce(F.col(role), F.lit(""))
    content = F.array_join(F.transform(parts, _visit), "")
    media = F.filter(parts, lambda part: ~part["kind"].eqNullSafe("text"))
    turns = messages.select(
        F.col(conv),
        F.struct(
            F.col(turn).alias("turn"), speaker.alias("role"), F.coalesce(content, F.lit("")).alias("content"),
            F.coalesce(media, F.array().cast(f"array<{PART}>")).alias("media"),
        ).alias("said"),
    )
    together = turns.groupBy(conv).agg(F.array_sort(F.collect_list("said")).alias("said"))

    def lengths(said: Column) -> Column:
        head = F.length(escape(said["role"])) + len(OPEN) + len(SAYS)
        body = F.length(said["content"])
        trained = said["role"] == "assistant"
        return F.struct(
            F.when(trained, head).otherwise(head + body).alias("lead"),
            F.when(trained, body).otherwise(0).alias("loss"),
            F.lit(len(CLOSE)).alias("tail"),
        )

    def render(said: Column) -> Column:
        return F.concat(F.lit(OPEN), escape(said["role"]), F.lit(SAYS), said["content"], F.lit(CLOSE))

    attachments = F.flatten(
        F.transform("said", lambda said, i: F.transform(
            said["media"],
            lambda part: F.struct(i.alias("turn"), part["kind"].alias("kind"), part["ref"].alias("ref"),
                                  F.coalesce(part["tokens"], F.lit(1)).alias("tokens")),
        ))
    )
    return together.select(
        conv,
        F.array_join(F.transform("said", render), "").alias("formatted"),
        F.transform("said", lengths).alias("loss_mask"),
        attachments.alias("attachments"),
        F.size("said").cast("long").alias("n_turns"),
    ).withColumn("media_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, x: n + x["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string: an array of (role, content), still escaped.

    Control strings never occur inside an escaped text, so splitting at them is exact."""
    turns = F.split(formatted, CLOSE)
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda turn: F.struct(
            F.regexp_extract(turn, f"(?s)^{OPEN}(.*?){SAYS}", 1).alias("role"),
            F.regexp_extract(turn, f"(?s)^{OPEN}.*?{SAYS}(.*)$", 1).alias("content"),
        ),
    )


def trained_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    turns = F.split(formatted, CLOSE)
    under = F.transform(
        F.arrays_zip(F.slice(turns, 1, F.size(turns) - 1).alias("turn"), loss_mask.alias("mask")),
        lambda x: F.substring(x["turn"], x["mask"]["lead"] + 1, x["mask"]["loss"]),
    )
    return unescape(F.array_join(under, ""))


def formatted_digests(messages: DataFrame) -> DataFrame:
    """Plain ``conv_id, turn, role, text`` rows formatted, then read back from the string.

    Per conversation: turns, a digest of roles and texts, the trained text's length and digest."""
    typed = messages.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    chats = format_conversations(typed)
    turns = F.transform(
        read_turns(F.col("formatted")),
        lambda turn: F.concat(unescape(turn["role"]), F.lit("\n"), unescape(turn["content"]), F.lit("\n")),
    )
    read_back = chats.select(
        "conv_id", "formatted",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        trained_text(F.col("formatted"), F.col("loss_mask")).alias("trained"),
    )
    return read_back.select(
        "conv_id", "n_turns", "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
