"""Training examples from dialogues, one for each speaker's point of view.

For every participant, the dialogue is rendered with that speaker as the assistant and all others
as named users; only the assistant's words are to be learned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: What a turn takes besides its text, in characters.
TURN_SIZE = 1_000


def _harmless(text: Column) -> Column:
    """``text`` without the marks that begin and end a message, so that no speaker can write a turn of
    someone else's."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")


def _header(message: Column) -> Column:
    named = F.when(message["name"].isNull(), "").otherwise(F.concat(F.lit(" name="), message["name"]))
    return F.concat(F.lit("<|im_start|>"), message["role"], named, F.lit("\n"))


def _divided(said: DataFrame, narrated: Column, part_size: int, lead_in: int) -> DataFrame:
    """(conversation, part, turn, speaker, content, fresh) of dialogues too large for one task.

    Turns that a part repeats from earlier ones are not ``fresh``. No task sees a whole dialogue:
    sizes are summed within ranges of turns, and over the table of these ranges.
    """
    order = ["conversation", "turn", "speaker", "content"]
    size = F.length("content").cast("long") + TURN_SIZE
    sizes = {"before": size, "told": F.when(narrated, size).otherwise(0)}
    turns = said.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    ranges = turns.groupBy("conversation", "range").agg(*[F.sum(x).alias(f"{name}_range") for name, x in sizes.items()])
    earlier = Window.partitionBy("conversation").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("conversation", "range", *[F.coalesce(F.sum(f"{name}_range").over(earlier), F.lit(0)).alias(f"{name}_range") for name in sizes])
    within = Window.partitionBy("conversation", "range").orderBy("turn", "speaker", "content").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.select("*", *[F.coalesce(F.sum(x).over(within), F.lit(0)).alias(name) for name, x in sizes.items()]).join(ranges, ["conversation", "range"])
    turns = turns.select(*order, *[(F.col(name) + F.col(f"{name}_range")).alias(name) for name in sizes])
    turns = turns.withColumn("block", F.floor(F.col("before") / part_size))

    # One row for each part. A turn larger than a part leaves blocks empty, so parts are numbered anew.
    by_block = Window.partitionBy("conversation").orderBy("block")
    parts = turns.groupBy("conversation", "block").agg(F.min("before").alias("first"))
    parts = parts.select("conversation", "block", (F.row_number().over(by_block) - 1).cast("long").alias("part"), F.lead("first").over(by_block).alias("next"))
    turns = turns.join(parts, ["conversation", "block"])
    kept = narrated & (F.col("told") + size <= part_size / 4)
    result = ["conversation", "part", "turn", "speaker", "content"]
    own = turns.select(*result, F.lit(True).alias("fresh"))
    preceding = turns.where(~kept & (F.col("next") - F.col("before") <= lead_in)).withColumn("part", F.col("part") + 1).select(*result, F.lit(False).alias("fresh"))
    later = parts.select("conversation", F.col("part").alias("later"))
    repeated = turns.where(kept).join(later, "conversation").where("later > part").withColumn("part", F.col("later")).select(*result, F.lit(False).alias("fresh"))
    return own.unionAll(preceding).unionAll(repeated)


def perspectives(
    turns: DataFrame,
    narrators: Sequence[str] = ("system",),
    part_size: int = 1 << 24,
    lead_in: int = 100_000,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """(conversation, part, assistant, messages, text, learned) for each participant of each dialogue.

    ``messages`` has role, name, content and whether it is learned; ``text`` is the rendered
    dialogue, and ``learned`` the ranges of its characters, from 0 and without the end, that are. In
    ``text`` the marks around messages lose their bars where a speaker wrote them, and names stay on one line.
    Narrators keep their own role in every rendering and have none of their own.

    A dialogue is whole in part 0 unless it is too large for one task: above ``part_size``
    characters, with ``TURN_SIZE`` added for each turn, it goes on in further parts. These begin
    with the narrators' earlier messages, the first ones up to a quarter of a part, and with the
    turns just before, up to ``lead_in``; nothing of that is learned again. Parts without a word
    of their assistant are there too.
    Repeated turns stay, in the order of speaker and text. A null text is an empty message, which
    is not learned; a turn without speaker is said by ``unknown``, who is no participant; a null
    turn number is 0. Rows without a conversation belong to no dialogue.
    """
    said = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"),
        F.coalesce(F.col(turn).cast("long"), F.lit(0)).alias("turn"),
        F.coalesce(F.nullif(F.trim(F.col(speaker).cast("string")), F.lit("")), F.lit(UNKNOWN)).alias("speaker"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("content"),
    )
    size = F.sum(F.length("content").cast("long") + TURN_SIZE)
    large = said.groupBy("conversation").agg(size.alias("size")).where(F.col("size") > part_size).select("conversation")
    placed = said.select("conversation", F.lit(0).cast("long").alias("part"), "turn", "speaker", "content", F.lit(True).alias("fresh"))
    if not large.isEmpty():
        large = F.broadcast(large)  # at most one id for each ``part_size`` characters of the corpus
        divided = _divided(said.join(large, "conversation", "left_semi"), F.col("speaker").isin(list(narrators)), part_size, lead_in)
        placed = placed.join(large, "conversation", "left_anti").unionByName(divided)
    turns_of_part = F.array_sort(F.collect_list(F.struct("turn", "speaker", "content", "fresh")))
    parts = placed.groupBy("conversation", "part").agg(turns_of_part.alias("said"))
    participants = said.where(~F.col("speaker").isin(UNKNOWN, *narrators)).select("conversation", F.col("speaker").alias("assistant")).distinct()

    def seen(message: Column) -> Column:
        own, narrated = message["speaker"] == F.col("assistant"), message["speaker"].isin(list(narrators))
        return F.struct(
            F.when(own, "assistant").when(narrated, message["speaker"]).otherwise("user").alias("role"),
            F.when(~own & ~narrated, message["speaker"]).alias("name"),
            message["content"].alias("content"),
            (own & message["fresh"] & (message["content"] != "")).alias("learned"),
        )

    def shown(message: Column) -> Column:
        name = F.regexp_replace(_harmless(message["name"]), r"\s+", " ")
        return F.struct(message["role"].alias("role"), name.alias("name"), _harmless(message["content"]).alias("content"), message["learned"].alias("learned"))

    views = parts.join(participants, "conversation").withColumn("messages", F.transform("said", seen)).withColumn("shown", F.transform("messages", shown))
    rendered = F.transform("shown", lambda m: F.concat(_header(m), m["content"], F.lit("<|im_end|>\n")))
    ranges = F.aggregate(
        "shown",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found")),
        lambda done, m: F.struct(
            (done["at"] + F.length(_header(m)) + F.length(m["content"]) + F.length(F.lit("<|im_end|>\n"))).alias("at"),
            F.when(
                m["learned"],
                F.concat(
                    done["found"],
                    F.array(F.struct((done["at"] + F.length(_header(m))).alias("start"), (done["at"] + F.length(_header(m)) + F.length(m["content"])).alias("end"))),
                ),
            ).otherwise(done["found"]).alias("found"),
        ),
        lambda done: done["found"],
    )
    return views.select(
        F.col("conversation").alias(conversation), "part", "assistant", "messages", F.array_join(rendered, "").alias("text"), ranges.alias("learned")
    )
