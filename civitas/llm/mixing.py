"""Mixing sources of text to target weights, with a limit on how often a source repeats.

Sources share the corpus's words by weight.  A source whose share would repeat
it more than ``most_epochs`` times is held at that, and the rest is shared out
again by weight until no source is above its limit.  A source then gives each
document as many whole times as its target holds, and what is left is filled
with documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.store import broadcast_within, free_name, parts_of, stored
from civitas.operators.ranking import number_rows
from civitas.sources.tables import table_path

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
SEED = 42
ORDER_BITS = 63
PART_BITS = 12
BROADCAST_SOURCES = 100_000


def word_count(text: Column | str) -> Column:
    """Words between white space; none in a NULL text."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def draw(doc_id: Column, seed: int = SEED) -> Column:
    """A document's place in the random order, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - ORDER_BITS)


def fill_targets(sources: DataFrame, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources(words, weight, ...)``: the words that each source gives to the mix.

    Only a few sums come back from each pass; the number of passes is at most
    that of the sources.
    """
    cap = F.col("words") * F.lit(float(most_epochs))
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        total, held, weight = sources.agg(
            F.sum("words"), F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not weight or (risen := (total - held) / weight) <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = risen


def source_plan(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``(source, words, target, whole, cut, extra)``: whole repetitions, and the places of documents that come once more.

    Those are all up to ``cut``, the last place that stays within the target,
    and the one behind it whose size fits the gap best.  The order is first
    summed in equal parts, so that only the documents of one part of each
    source are put in order one by one.
    """
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("words", F.lit(0))), F.lit(0)).cast("long")
    sources = sources.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("words"))
    part = F.shiftright("place", ORDER_BITS - PART_BITS)
    by_source = Window.partitionBy("source").orderBy("part")
    parts = sizes.groupBy("source", part.alias("part")).agg(F.sum("size").alias("sum"))
    parts = parts.withColumn("before", F.sum("sum").over(by_source) - F.col("sum"))
    edges = parts.withColumnRenamed("source", "of").join(sources.select("source", "rest"), F.col("of").eqNullSafe(F.col("source")))
    edges = edges.where("rest > 0 AND before < rest AND before + sum >= rest").select("of", F.col("part").alias("edge"), "before", "rest")
    last = sizes.join(broadcast_within(edges, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("of")) & (part == F.col("edge")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    last = last.withColumn("upto", upto).withColumn("fits", F.col("upto") <= F.col("rest"))
    start = F.shiftleft(F.col("edge"), ORDER_BITS - PART_BITS) - 1
    cuts = last.groupBy(F.col("source").alias("of")).agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("place"))), F.max(start)).alias("cut"),
        (F.max("rest") - F.coalesce(F.max(F.when(F.col("fits"), F.col("upto"))), F.max("before"))).alias("gap"),
    )
    behind = sizes.join(broadcast_within(cuts, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("of")))
    behind = behind.withColumn("miss", F.abs(F.col("gap") - F.col("size"))).where("place > cut AND miss < gap")
    extras = behind.groupBy(F.col("of").alias("extra_of")).agg(F.min(F.struct("miss", "place"))["place"].alias("extra"))
    planned = sources.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
    planned = planned.join(extras, F.col("source").eqNullSafe(F.col("extra_of")), "left")
    none = F.lit(-1).cast("long")
    return planned.select("source", "words", "target", "whole", F.coalesce("cut", none).alias("cut"), F.coalesce("extra", none).alias("extra"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_epochs: float = MOST_EPOCHS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Sizes of all ``docs(doc_id, source, text)`` and the plan of their sources.

    Sources take ``weights`` in turn by code point, a NULL source last.  Rows
    that share an id are drawn together.  Sources without words have target 0.
    """
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size"), draw(F.col("doc_id"), seed).alias("place")), "sizes")
    sources = number_rows(sizes.groupBy("source").agg(F.sum("size").alias("words")), [F.asc_nulls_last("source")], "position")
    turn = (F.col("position") - 1) % len(weights) + 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    # Saved in a few files, as each pass over the targets reads it.
    weighted = stored(weighted.select("source", "words", "weight").coalesce(parts_of(docs)), "source-weights")
    return sizes, stored(source_plan(sizes, fill_targets(weighted, most_epochs)).coalesce(parts_of(docs)), "mix-plan")


def copies(plan: Column, place: Column) -> Column:
    """How often the mix takes a document, by its source's plan."""
    return plan["whole"] + ((place <= plan["cut"]) | (place == plan["extra"])).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_epochs: float = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; columns stay as they are."""
    _, plan = plan_mix(docs, weights, most_epochs, seed)
    of, times = free_name(docs, "mix_source"), free_name(docs, "mix_times")
    plan = broadcast_within(plan.select(F.col("source").alias(of), F.struct("whole", "cut", "extra").alias(times)), BROADCAST_SOURCES)
    taken = copies(F.col(times), draw(docs["doc_id"], seed))
    joined = docs.join(plan, docs["source"].eqNullSafe(plan[of])).withColumn(times, taken).where(F.col(times) > 0)
    return joined.withColumn(times, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times)))).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size, its source's size and target, and the words that the mix takes from it."""
    sizes, plan = plan_mix(spark.read.parquet(table_path(folder, "documents")))
    plan = broadcast_within(plan.withColumnRenamed("source", "of"), BROADCAST_SOURCES)
    joined = sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
    taken = (F.col("size") * copies(F.struct("whole", "cut", "extra"), F.col("place"))).alias("taken")
    return joined.select("doc_id", "size", F.col("words").alias("source_size"), "target", taken)
