"""Format conversations as training text with a loss mask.

A message holds typed parts: text, or an image, a sound or a document that is
kept elsewhere. Parts are visited in order. Text is written out; an attachment
becomes a placeholder, its address goes to a list, and its token count is added
to the number of tokens the conversation will take beyond its text. Each message
is written as::

    <|turn|>role<|text|>content<|end|>

A backslash is put into control strings that a text holds itself, and before its
own backslashes, so the text can be read back and can't end a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshift.llm.matches import bound, running_sums

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# The start of a control string of this or another common template.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>)"

PARTS = "array<struct<type: string, text: string, address: string, n_tokens: int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text: Column) -> Column:
    """The parts of a message that is a plain text; a missing one is empty."""
    part = F.struct(
        F.lit("text").alias("type"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("address"),
        F.lit(0).alias("n_tokens"),
    )
    return F.array(part).cast(PARTS)


def _visit(part: Column) -> Column:
    placeholder = F.concat(F.lit("<|"), F.coalesce(part["type"], F.lit("text")), F.lit("|>"))
    is_text = F.coalesce(part["type"], F.lit("text")) == "text"
    return F.when(is_text, escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text for each conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PARTS``; a
    part without a type is text). Rows are ordered by turn, those without one
    first, and equal turns by role and content. A missing role is an empty one.

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss`` (``start`` and
    ``size``, in characters, of the content written by ``trained_role``),
    ``attachments`` (addresses in order; null where a part has none) and
    ``attachment_tokens``.
    """
    attached = F.filter("parts", lambda p: F.coalesce(p["type"], F.lit("text")) != "text")
    message = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform("parts", _visit), "").alias("content"),
        F.transform(attached, lambda p: p["address"]).alias("addresses"),
        F.aggregate(attached, F.lit(0), lambda n, p: n + F.coalesce(p["n_tokens"], F.lit(0))).alias("n_tokens"),
    )
    conversations = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))

    def head(message: Column) -> Column:
        return F.concat(F.lit(TURN), escape(message["role"]), F.lit(TEXT))

    def spans(ends: Column) -> Column:
        return F.transform(
            "messages",
            lambda m, i: F.struct(
                (F.get(ends, i) - F.length(m["content"]) - len(END)).alias("start"),
                F.length(m["content"]).alias("size"),
                m["role"].alias("role"),
            ),
        )

    sizes = F.transform("messages", lambda m: F.length(head(m)) + F.length(m["content"]) + len(END))
    return conversations.select(
        "conv_id",
        F.size("messages").cast("long").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(head(m), m["content"], F.lit(END))), "").alias("formatted"),
        F.transform(
            F.filter(bound(running_sums(sizes), spans), lambda s: s["role"] == trained_role),
            lambda s: F.struct(s["start"].alias("start"), s["size"].alias("size")),
        ).alias("loss"),
        F.flatten(F.transform("messages", lambda m: m["addresses"])).alias("attachments"),
        F.aggregate("messages", F.lit(0), lambda n, m: n + m["n_tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """``role`` and ``text`` of each message of a formatted conversation."""
    messages = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(
        F.slice(messages, 1, F.size(messages) - 1),
        lambda m: F.struct(
            unescape(F.substring_index(F.substring(m, len(TURN) + 1, F.length(m)), TEXT, 1)).alias("role"),
            unescape(F.substring_index(m, TEXT, -1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return bound(
        formatted,
        lambda whole: F.array_join(F.transform(loss, lambda s: unescape(F.substring(whole, s["start"] + 1, s["size"]))), ""),
    )
