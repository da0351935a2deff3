"""Mixing sources to target weights, without sorting documents.

Documents are ordered by a hash. Sums of words by source and hash bucket show in which bucket a
source's budget ends; only that bucket is divided further, until one hash value is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.sources import fs

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
LEVEL_BITS = 12
LEVELS = 5


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than space and the control characters 9 to 13."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Share all words among sources by weight, up to ``MOST_COPIES`` times what a source has.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources in the order of their
    code points, null last, take the weights in turn. What a source can't use goes to the others by
    weight. Returns the rows with ``target``.
    """
    everything = Window.partitionBy()
    name_order = Window.orderBy(F.col("source").asc_nulls_last())
    fill_order = Window.orderBy("fullness", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(name_order) - 1) % len(weights) + 1)
    most = F.col("source_size") * MOST_COPIES
    earlier, rest = fill_order.rowsBetween(Window.unboundedPreceding, -1), fill_order.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("fullness", most / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0)))
                    / F.sum("weight").over(rest))
        .withColumn("level", F.min(F.when(F.col("fullness") >= F.col("level"), F.struct("fullness", "source", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least(most.cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _order(docs: DataFrame) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*(F.col(c) for c in ("doc_id", "text") if c in docs.columns)), 64 - LEVEL_BITS * LEVELS)


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add to every document how much of it the mix takes: ``size``, ``source_size``, ``target``, ``taken``.

    Each document is taken a whole number of times, at most ``MOST_COPIES``; ``taken`` counts its
    words with repeats. A source's documents below its last hash value are taken once more than the
    others, so its total differs from the target by half of one document at most. Rows equal in
    ``doc_id`` and ``text`` are taken alike. A null text has size 0 and a null source is a source of
    its own. Existing columns with the four names are replaced. The result is the same in each run.
    """
    spark = docs.sparkSession
    work = fs.new_run_dir(spark, "mixing")
    docs = docs.drop("size", "source_size", "target", "taken")
    measured = docs.select("source", word_count().alias("size"), _order(docs).alias("place"))
    measured.filter("size > 0").write.parquet(f"{work}/sizes")
    sizes = spark.read.parquet(f"{work}/sizes")
    totals = docs.select("source").distinct().join(
        sizes.groupBy(F.col("source").alias("name")).agg(F.sum("size").alias("words")), F.col("source").eqNullSafe(F.col("name")), "left")
    targets = source_targets(totals.select("source", F.coalesce("words", F.lit(0)).alias("source_size")), weights)
    copies = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MOST_COPIES))).otherwise(0)
    targets.withColumn("copies", copies.cast("int")).write.parquet(f"{work}/targets")
    targets = spark.read.parquet(f"{work}/targets")

    # The bucket in which each source's budget ends, one level finer each time.
    ends = targets.select("source", F.lit(0).cast("long").alias("bucket"), (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        finer = sizes.select(F.col("source").alias("name"), "size", F.shiftright("place", shift).alias("fine"))
        inside = F.col("source").eqNullSafe(F.col("name")) & (F.shiftright("fine", LEVEL_BITS) == F.col("bucket"))
        sums = finer.join(ends.select("source", "bucket", "left"), inside).groupBy("source", "fine", "left").agg(F.sum("size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("source").orderBy("fine")) - F.col("size")
        last = F.col("left") < F.col("before") + F.col("size")
        found = sums.withColumn("before", before).filter(last).groupBy("source").agg(
            F.min(F.struct("fine", (F.col("left") - F.col("before")).alias("left"), "size")).alias("end"))
        found.select("source", F.col("end.fine").alias("bucket"), "end.left", "end.size").write.parquet(f"{work}/level-{level}")
        ends = spark.read.parquet(f"{work}/level-{level}")
    end = F.when(F.col("left") * 2 >= F.col("size"), F.col("bucket") + 1).otherwise(F.col("bucket"))
    targets.join(ends.select(F.col("source").alias("name"), end.alias("end")), F.col("source").eqNullSafe(F.col("name")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "copies", F.coalesce("end", F.lit(0)).alias("end"),
    ).coalesce(1).write.parquet(f"{work}/plan")
    plan = spark.read.parquet(f"{work}/plan")
    taken = F.col("size") * (F.col("copies") + F.when(F.col("place") < F.col("end"), 1).otherwise(0))
    measured = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col("source").alias("_own"),
                           word_count().alias("size"), _order(docs).alias("place"))
    return measured.join(plan, F.col("_own").eqNullSafe(F.col("_source"))).select(
        "_row.*", "size", "source_size", "target", taken.cast("long").alias("taken"))


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """One row for each time the mix takes a document; documents it leaves out, and those without words, are gone."""
    times = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    rows = F.array_repeat(F.struct(*(F.col(f"`{c}`") for c in mixed.columns if c not in ("size", "source_size", "target", "taken"))), times)
    return mixed.filter(times > 0).select(F.explode(rows).alias("_row")).select("_row.*")
