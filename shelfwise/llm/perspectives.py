"""Dialogues rendered for training from each participant's point of view.

For every participant of a conversation, that speaker's turns are the
assistant's and all others are named users; a system turn stays one and is no
participant. Only the assistant's words are learned from. Long dialogues are
rendered in parts, each of which starts with the system turn and the last turns
before it. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir

#: Turns in one rendered part; longer dialogues go on in the next part.
PART_TURNS = 64
#: Turns repeated from the part before.
CONTEXT_TURNS = 8
_END = "<|end|>\n"


def _plain(text: Column) -> Column:
    """Text in which nothing reads as a mark of the format."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _with_context(parts: DataFrame, first_system: DataFrame, context_turns: int) -> DataFrame:
    """``parts`` with ``before``: the system turn, if it came earlier, and the last turns of the part before."""
    key = ["conv_id", "block", "more"]
    same = lambda a, b, columns: reduce(and_, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns])
    # Only the parts' numbers are put in order over a whole conversation, not their turns.
    following = F.lead(F.struct("block", "more")).over(Window.partitionBy("conv_id").orderBy("block", "more"))
    follows = parts.select(*key).withColumn("next", following).where("next is not null")
    last = F.slice("turns", -F.least(F.size("turns"), F.lit(context_turns)), context_turns) if context_turns else F.slice(
        "turns", 1, 0)
    tails = (parts.select(*key, last.alias("tail")).alias("p").join(follows.alias("f"), same("p", "f", key))
             .select("p.conv_id", "next.block", "next.more", "tail"))
    system = F.filter(F.array("first"), lambda t: t.isNotNull() & (t < F.get(F.concat("tail", "turns"), F.lit(0))))
    return (parts.alias("p").join(tails.alias("t"), same("p", "t", key), "left")
            .join(first_system.alias("s"), same("p", "s", ["conv_id"]), "left")
            .select("p.*", F.coalesce("tail", F.slice("turns", 1, 0)).alias("tail"), "first")
            .withColumn("before", F.concat(system, "tail")).drop("tail", "first"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS,
                        context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """(conv_id, participant, part, n_turns, text, learn) for conversations, participants and parts.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``text`` holds
    the turns as ``<|assistant|>``, ``<|system|>`` or ``<|user NAME|>``, a new
    line, the words, and ``<|end|>``; ``learn`` the stretches to learn from
    (character positions, stop excluded): the participant's words with the end
    mark. Parts follow each other in order of ``part`` (a pair of numbers). Each
    later part starts with the conversation's first system turn and the last
    ``context_turns`` turns of the part before; these are neither learned from
    again nor counted in ``n_turns``.

    Repeated rows are one turn; turns of one number are ordered by role and
    text, nulls first. A null text is empty. A turn without role is the user
    ``unknown`` and no participant. A conversation without participants has no
    row. A null ``conv_id`` is a conversation of its own. A working table is
    written under the shared folder.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    block = F.floor(F.coalesce("turn", F.lit(-1)) / part_turns)
    # Numbers within a block keep each part bounded even if turn numbers repeat.
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    parts = (turns.withColumn("block", block)
             .withColumn("more", F.floor((F.row_number().over(order) - 1) / part_turns))
             .groupBy("conv_id", "block", "more")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    # Stored, so that the turns are sorted and put together once.
    folder = new_run_dir(turns.sparkSession, "perspectives")
    parts.write.parquet(f"{folder}/parts")
    parts = turns.sparkSession.read.parquet(f"{folder}/parts")
    first = F.array_min(F.filter("turns", lambda t: t["role"] == "system"))
    first_system = parts.select("conv_id", first.alias("first")).where("first is not null").groupBy("conv_id").agg(
        F.min("first").alias("first"))
    people = (parts.select(F.col("conv_id").alias("of"), F.explode(F.array_distinct("turns.role")).alias("participant"))
              .where("participant is not null and participant <> 'system'").distinct())
    parts = _with_context(parts, first_system, context_turns)
    both = parts.join(people, F.col("conv_id").eqNullSafe(F.col("of")))

    own = lambda t: t["role"].eqNullSafe(F.col("participant"))
    head = lambda t: (F.when(own(t), F.lit("<|assistant|>\n")).when(t["role"] == "system", F.lit("<|system|>\n"))
                      .otherwise(F.concat(F.lit("<|user "), _plain(F.coalesce(t["role"], F.lit("unknown"))),
                                          F.lit("|>\n"))))
    said = F.transform(F.concat("before", "turns"), lambda t, i: F.struct(
        head(t).alias("head"), F.concat(_plain(t["text"]), F.lit(_END)).alias("words"),
        (own(t) & (i >= F.size("before"))).alias("own")))
    ends = F.aggregate("said", F.array(F.lit(0)), lambda sums, s: F.concat(
        sums, F.array(F.element_at(sums, -1) + F.length(s["head"]) + F.length(s["words"]))))
    spans = F.transform("said", lambda s, i: F.when(s["own"], F.struct(
        (F.get("ends", i) + F.length(s["head"])).alias("start"), F.get("ends", i + 1).alias("stop"))))
    return (both.withColumn("said", said).withColumn("ends", ends)
            .select("conv_id", "participant", F.struct("block", "more").alias("part"), F.size("turns").alias("n_turns"),
                    F.array_join(F.transform("said", lambda s: F.concat(s["head"], s["words"])), "").alias("text"),
                    F.filter(spans, lambda s: s.isNotNull()).alias("learn")))
