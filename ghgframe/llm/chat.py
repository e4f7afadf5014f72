"""Rebuild conversations from event logs and render them for chat training.

A log has one row per event: ``conv_id``, ``seq``, ``kind``, ``role`` and ``text``.  A ``message``
starts a new message, a ``delta`` adds text to the current one, an ``edit`` replaces its text, and
``regenerate`` empties it for the deltas that follow.  Events of a conversation are folded in the
order of ``seq`` (null last; ties by kind, role and text).  Every row counts, repeated ones too; null
texts and roles are empty.

A message is rendered as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break.  Inside roles and texts each ``<|`` gets a backslash after the ``<``, and one more if
backslashes stand there already, so no control string can appear and the texts can be read back.
A line break in a role, which would end it, is written as ``<n|``.
A conversation becomes one row, as its training example is one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    return F.replace(F.regexp_replace(role, r"<(\\*)(n?)\|", r"<\\$1$2|"), F.lit("\n"), F.lit("<n|"))


def unescaped_role(role: Column) -> Column:
    return F.regexp_replace(F.replace(role, F.lit("<n|"), F.lit("\n")), r"<\\(\\*)(n?)\|", r"<$1$2|")


def turn_events(turns: DataFrame) -> DataFrame:
    """Events of a table of finished turns (``conv_id``, ``turn``, ``role``, ``text``)."""
    return turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                        "role", "text")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, number, role, text) of every message after all its events."""
    order = Window.partitionBy("conv_id").orderBy(
        F.col("seq").asc_nulls_last(), "kind", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = events.select(
        "conv_id", F.coalesce("role", F.lit("")).alias("role"),
        F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"),
        F.row_number().over(order).alias("at"),
        F.count_if(F.col("kind") == "message").over(so_far).alias("number"),
        F.count_if(F.col("kind").isin("message", "edit", "regenerate")).over(so_far).alias("version"))
    versions = placed.groupBy("conv_id", "number", "version").agg(
        F.min_by("role", "at").alias("role"),
        F.sort_array(F.collect_list(F.struct("at", "text"))).alias("parts"))
    return (versions.groupBy("conv_id", "number")
            .agg(F.min_by("role", "version").alias("role"), F.max_by("parts", "version").alias("parts"))
            .select("conv_id", "number", "role", F.array_join("parts.text", "").alias("text")))


def rendered(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans): the rendered conversation, and start and length, in
    characters from 0, of each text that is learned."""
    before = (Window.partitionBy("conv_id").orderBy("number")
              .rowsBetween(Window.unboundedPreceding, -1))
    head = F.concat(F.lit(START), escaped_role(F.col("role")), F.lit("\n"))
    body = F.struct((F.coalesce(F.sum(F.length("shown")).over(before), F.lit(0))
                     + F.length("head")).cast("int").alias("start"),
                    F.length("body").alias("length"))
    shown = final_messages(events).select(
        "conv_id", "number", "role", head.alias("head"), escaped(F.col("text")).alias("body")
    ).withColumn("shown", F.concat("head", "body", F.lit(END)))
    return (shown.select("conv_id", "number", "shown",
                         F.when(F.col("role") == LEARNED_ROLE, body).alias("span"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(
                F.struct("number", "shown", "span"))).alias("messages"))
            .select("conv_id", F.array_join("messages.shown", "").alias("formatted"),
                    F.filter("messages.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    shown = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda part: part != "")

    def turn(part):
        plain = F.substr(part, F.lit(len(START) + 1))
        role = F.substring_index(plain, "\n", 1)
        return F.struct(unescaped_role(role).alias("role"), unescaped(
            F.substr(plain, F.length(role) + 2)).alias("text"))
    return F.transform(shown, turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substr(formatted, s.start + 1, s.length))), "")
