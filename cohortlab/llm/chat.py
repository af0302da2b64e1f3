"""Chat transcripts as training text, with typed content parts and a loss mask.

A message's content is a list of parts.  One pass over the parts turns text
into escaped text and each image, audio or document part into a placeholder,
and records where the attachment belongs and how many tokens it expands to.
A conversation becomes one string of marked turns; the loss mask holds the
ranges of the assistant's words in it.  Everything is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.spans import blocks_of, cut

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<type:string,text:string,ref:string,tokens:int>"


def escape(text: Column) -> Column:
    """Put a backslash into ``<|``, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A message content of a single text part."""
    none = F.lit(None).cast("string")
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.alias("ref"), F.lit(0).alias("tokens")))


def flatten_parts(parts: Column) -> Column:
    """``body`` and ``attachments`` of a content list.

    Neighbouring text parts are joined and then escaped, so that no control string
    can be put together from several.  Other parts become ``<|type|>`` and an
    attachment ``type, ref, tokens`` in the same order.  Null lists, parts and
    texts add nothing.
    """
    parts = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    is_text = lambda p: F.coalesce(p["type"], F.lit("text")) == "text"
    texts = F.transform(parts, lambda p: F.when(is_text(p), F.coalesce(p["text"], F.lit(""))).otherwise(""))
    marks = F.transform(F.filter(parts, lambda p: ~is_text(p)), lambda p: F.concat(
        F.lit("<|"), F.regexp_replace(p["type"], r"[^A-Za-z0-9_]", "_"), F.lit("|>")))
    # Places of the other parts; the texts between two of them are one run.
    at = F.filter(F.transform(parts, lambda p, i: F.when(~is_text(p), i + 1)), lambda i: i.isNotNull())
    starts, ends = F.concat(F.array(F.lit(0)), at), F.concat(at, F.array(F.size(parts) + 1))
    runs = F.zip_with(starts, ends, lambda start, end: escape(F.array_join(F.slice(texts, start + 1, end - start - 1), "")))
    body = F.zip_with(runs, marks, lambda run, mark: F.concat(run, F.coalesce(mark, F.lit(""))))
    attached = F.transform(F.filter(parts, lambda p: ~is_text(p)), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens")))
    return F.struct(F.array_join(body, "").alias("body"), attached.alias("attachments"))


def format_chats(messages: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conv_id, turn, role, parts``.

    Returns ``conv_id, formatted, loss, attachments, attachment_tokens``;
    ``loss`` lists the character ranges of the assistant's content.  Turns are
    in order of ``turn``, nulls first; equal turns follow by role and content.
    A null role is empty; line feeds and backslashes in a role are written as
    ``\\n`` and ``\\\\``.
    """
    role = F.replace(F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    turns = messages.select("conv_id", "turn", role.alias("role"), flatten_parts(F.col("parts")).alias("flat"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", F.col("flat.body").alias("body"), F.col("flat.attachments").alias("attachments")))).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["body"], F.lit(END + "\n")))
    ranges = F.array().cast("array<struct<start:long,end:long>>")
    # Where each turn's content lies, from the lengths of what stands before it.
    loss = F.aggregate("turns", F.struct(F.lit(0).cast("long").alias("at"), ranges.alias("found")), lambda acc, t: F.struct(
        (acc["at"] + F.length(t["role"]) + F.length(t["body"]) + len(START + END) + 2).cast("long").alias("at"),
        F.when(t["role"] == "assistant", F.concat(acc["found"], F.array(F.struct(
            (acc["at"] + len(START) + F.length(t["role"]) + 1).cast("long").alias("start"),
            (acc["at"] + len(START) + F.length(t["role"]) + 1 + F.length(t["body"])).cast("long").alias("end")))))
        .otherwise(acc["found"]).alias("found")), lambda acc: acc["found"])
    attached = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return chats.select("conv_id", F.array_join(written, "").alias("formatted"), loss.alias("loss"), attached.alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """``role`` and ``text`` of each turn, read back from a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda t, i: i > 0)

    def turn(t):
        role = F.substring_index(t, "\n", 1)
        body = F.substring(t, F.length(role) + 2, F.length(t) - F.length(role) - len(END) - 2)
        plain = F.replace(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), F.lit("\\\\"), F.lit("\\"))
        return F.struct(unescape(plain).alias("role"), unescape(body).alias("text"))

    return F.transform(turns, turn)


def digest_chats(messages: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` and digest what a reader of the output finds."""
    chats = format_chats(messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = (chats.withColumn("blocks", blocks_of(F.col("formatted")))
            .withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("learned", F.array_join(F.transform("loss", lambda r: unescape(cut(F.col("blocks"), r["start"], r["end"]))), "")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
