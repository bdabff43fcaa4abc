"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A document's expected number of copies follows the square
root of its size. The whole copies in it are certain; the fractions are the chances in a sample without
replacement, in which documents are ranked by random odds divided by inclusion odds and taken in that
order as long as they fit. The places where a source's sample passes over a document are found by
histograms of the ranks, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.workspace import run_dir

#: Histogram cells into which ranks are counted.
CELLS = 1 << 14

#: One word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeat: float = 3) -> DataFrame:
    """Target size per source: the total size shared by weight, none above ``repeat`` times its own.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code-point order, null
    last, take ``weights`` in turn. What a source cannot use is shared among the others by weight
    until all fit. Sorted by the share at which a source is full, the full ones come first, so
    running totals give the common share directly.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    most = repeat * F.col("source_size")
    fills = Window.orderBy("_full", F.col("source").asc_nulls_last())
    earlier = fills.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0))
    )
    ranked = sizes.withColumn("_weight", weight).withColumn("_full", most / F.col("_weight")).withColumn("_share", share)
    common = F.min(F.when(F.col("_share") <= F.col("_full"), F.struct("_full", "_share"))).over(everything)["_share"]
    target = F.least(most.cast("double"), common * F.col("_weight"))
    return ranked.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def uniform(seed: int, *keys: str) -> Column:
    """A number strictly between 0 and 1, the same for the same keys and seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that Spark knows its size when it plans joins with it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _next_stop(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """Where each group's sample stops next, and what is left of its budget there.

    ``state`` has the rank ``_from`` up to which a group is settled and its budget ``_left``. Documents
    behind it enter in order of rank unless they are larger than all that is left. ``_to`` is the rank of
    the first that doesn't fit behind those before it; groups whose documents all fit get 2.
    """
    near = ranked.join(state.select("_group", "_from", "_left"), "_group").where("_rank > _from AND _size <= _left")
    cell = F.floor(F.col("_rank") * CELLS)
    cells = near.groupBy("_group", cell.alias("_cell")).agg(F.sum("_size").alias("_sum"), F.first("_left").alias("_left"))
    ends = cells.withColumn("_end", F.sum("_sum").over(Window.partitionBy("_group").orderBy("_cell")))
    full = ends.where("_end > _left").groupBy("_group").agg(F.min(F.struct("_cell", (F.col("_end") - F.col("_sum")).alias("_before"))).alias("_b"))
    inside = near.join(full.select("_group", "_b.*"), "_group").where(cell == F.col("_cell"))
    upto = F.sum("_size").over(Window.partitionBy("_group").orderBy("_rank"))  # equal ranks enter together
    inside = inside.withColumn("_upto", F.col("_before") + upto)
    stops = inside.groupBy("_group").agg(
        F.min(F.when(F.col("_upto") > F.col("_left"), F.col("_rank"))).alias("_to"),
        F.coalesce(F.max(F.when(F.col("_upto") <= F.col("_left"), F.col("_upto"))), F.first("_before")).alias("_used"),
    )
    totals = cells.groupBy("_group").agg(F.sum("_sum").alias("_total"))
    used = F.coalesce("_used", "_total")
    return totals.join(stops, "_group", "left").join(state.select("_group", "_left"), "_group").select(
        "_group", F.coalesce("_to", F.lit(2.0)).alias("_to"), F.col("_left").alias("_most"), (F.col("_left") - used).alias("_left")
    )


def pareto_sample(rows: DataFrame, folder: str) -> DataFrame:
    """Mark (``picked``) a sample of each ``_group`` whose total ``_size`` comes near its budget.

    ``rows`` has ``_chance`` (inclusion probability below 1), ``_u`` (a uniform number strictly
    between 0 and 1) and ``_left`` (the group's budget, the same on all its rows). Rows enter in
    ascending order of odds(u) / odds(chance); those that don't fit are passed over, until none is
    small enough. Then one more, the one whose size is closest to what is left, closes the group if
    that brings it nearer. Rows with chance 0 never enter. Each pass over the table goes on to the
    next row that doesn't fit; as what is left shrinks quickly, there are few. ``rows`` is read several
    times, so pass a stored table; where each group stops is kept under ``folder``.
    """
    odds = F.col("_u") / (1 - F.col("_u")) * (1 - F.col("_chance")) / F.col("_chance")
    ranked = rows.withColumn("_rank", F.when(F.col("_chance") > 0, odds / (1 + odds)))
    near = _stored(ranked.where("_rank IS NOT NULL").select("_group", "_rank", "_size", "_left"), f"{folder}/ranks")
    state = near.groupBy("_group").agg(F.first("_left").alias("_left"), F.lit(-1.0).alias("_from"))
    near, stops = near.drop("_left"), []
    while True:
        stop = _stored(_next_stop(near, state), f"{folder}/stops_{len(stops)}")
        if stop.isEmpty():
            break
        state = stop.select("_group", "_left", F.col("_to").alias("_from"))
        stops.append(stop.withColumn("_from", F.lit(-1.0)) if not stops else stop.join(last, "_group"))
        last = stop.select("_group", F.col("_to").alias("_from"))
    if not stops:
        return ranked.drop("_rank").withColumn("picked", F.lit(False))
    spans = reduce(DataFrame.unionByName, stops).groupBy("_group").agg(
        F.collect_list(F.struct("_from", "_to", "_most")).alias("_spans"), F.min("_left").alias("_rest")
    )
    marked = ranked.join(_stored(spans, f"{folder}/spans"), "_group", "left")
    entered = F.coalesce(F.expr("exists(_spans, s -> _rank > s._from AND _rank < s._to AND _size <= s._most)"), F.lit(False))
    marked = marked.withColumn("_entered", entered)
    rest = F.coalesce("_rest", F.col("_left"))
    miss = F.abs(F.col("_size") - rest)
    closing = marked.where("NOT _entered AND _rank IS NOT NULL").where(miss < rest).groupBy("_group").agg(
        F.min(F.struct(miss.alias("_miss"), "_rank")).alias("_c")
    )
    closing = _stored(closing.select("_group", F.col("_c._rank").alias("_closing")), f"{folder}/closing")
    marked = marked.join(closing, "_group", "left")
    picked = F.col("_entered") | F.coalesce(F.col("_rank") == F.col("_closing"), F.lit(False))
    return marked.withColumn("picked", picked).drop("_rank", "_spans", "_rest", "_entered", "_closing")


def copy_rates(sized: DataFrame, targets: DataFrame, repeat: int) -> DataFrame:
    """Per source the ``rate`` at which copies follow the root of a document's size.

    With ``least(repeat, rate * sqrt(size))`` copies of each document, a source has its target size.
    Documents above some size are repeated most; from the largest down, the first size that can do
    with less settles the rate.
    """
    sizes = sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("_n"))
    sizes = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    order = Window.partitionBy("source").orderBy(F.col("size").desc())
    above = F.coalesce(F.sum(F.col("size") * F.col("_n")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    below = F.sum(F.pow("size", F.lit(1.5)) * F.col("_n")).over(order.rowsBetween(0, Window.unboundedFollowing))
    rates = sizes.select("source", "size", ((F.col("target") - repeat * above) / below).alias("rate"))
    fits = rates.where(F.col("rate") * F.sqrt("size") <= repeat)
    return fits.groupBy(F.col("source").alias("_source")).agg(F.max_by("rate", "size").alias("rate"))


def mix_sources(sized: DataFrame, folder: str, weights: tuple[float, ...] = (5, 2, 1), repeat: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document a mix takes so that every source comes near its target.

    ``sized`` has ``doc_id``, ``source`` and ``size``. Adds ``source_size``, ``target`` and
    ``taken``, a whole multiple of ``size`` of at most ``repeat``. Documents of size 0 take 0; null is
    a source like any other. Rows with equal ``doc_id`` are drawn together. The rows are stored
    under ``folder`` once and drawn from there; the same seed gives the same mix.
    """
    sized = _stored(sized, f"{folder}/sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeat)
    targets = _stored(targets, f"{folder}/targets").withColumnRenamed("source", "_source")
    rates = _stored(copy_rates(sized, targets, repeat), f"{folder}/rates").withColumnRenamed("_source", "_rated")
    targets = targets.join(rates, F.col("_source").eqNullSafe(F.col("_rated")), "left").drop("_rated")
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # a source without a rate repeats every document as often as it may
    copies = F.round(F.least(F.coalesce(F.col("rate") * F.sqrt("size"), F.lit(float(repeat))), F.lit(float(repeat))), 9)
    rows = rows.withColumn("_copies", F.when(F.col("size") > 0, copies).otherwise(0.0)).withColumn("_whole", F.floor("_copies"))
    certain = rows.groupBy(F.struct("source").alias("_group")).agg((F.first("target") - F.sum(F.col("_whole") * F.col("size"))).alias("_left"))
    certain = _stored(certain, f"{folder}/certain")
    rows = rows.withColumn("_group", F.struct("source")).join(certain, "_group").select(  # a struct joins null with null
        "*", F.col("size").alias("_size"), (F.col("_copies") - F.col("_whole")).alias("_chance"), uniform(seed, "doc_id").alias("_u")
    )
    taken = F.col("size") * (F.col("_whole") + F.col("picked").cast("long"))
    return pareto_sample(rows, folder).select(*sized.columns, "source_size", "target", taken.alias("taken"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents so that sources weigh 5, 2 and 1 in turn, none repeated over 3 times."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sized, run_dir(spark, "mixing")).drop("source")
