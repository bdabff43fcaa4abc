"""Clinic planning jobs: a workload forecast, and counts corrected for forms not yet entered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.plans.common import table

FORECAST_CUTOFF = dt.date(2024, 12, 1)
FORECAST_DAYS = 28
#: Four-week blocks that a forecast learns from.
BLOCKS = 13
NOWCAST_AS_OF = dt.date(2024, 10, 1)


def clinic_workload_forecast(spark: SparkSession, base_dir: str, cutoff: dt.date = FORECAST_CUTOFF) -> DataFrame:
    """Expected encounters per clinic for each of the four weeks' days from ``cutoff`` on.

    Each clinic gets its own model, fitted to the year before ``cutoff``: a level that drifts from one
    four-week block to the next, times a weekday pattern. How far the level drifts is estimated from
    the blocks' differences beyond what chance alone explains; without such drift the level is the
    plain mean. The weekday pattern is drawn towards none as far as chance explains it. Only one row
    of counts per clinic is ever put in order.
    """
    age = F.datediff(F.lit(cutoff), F.to_date("encounter_datetime"))  # 1 on the day before cutoff
    year = table(spark, base_dir, "encounters").where(
        F.col("location_id").isNotNull()
        & (F.col("encounter_datetime") < F.lit(cutoff))
        & (F.col("encounter_datetime") >= F.lit(cutoff - dt.timedelta(days=365)))
    )
    year = year.select("location_id", F.floor((age - 1) / FORECAST_DAYS).alias("block"), F.pmod(age, F.lit(7)).alias("weekday"))
    clinics = year.groupBy("location_id").agg(
        F.array(*[F.count_if(F.col("block") == b).cast("double") for b in reversed(range(BLOCKS))]).alias("blocks"),
        F.array(*[F.count_if((F.col("weekday") == d) & (F.col("block") < BLOCKS)).cast("double") for d in range(7)]).alias("weekdays"),
    )
    total = "aggregate(weekdays, 0D, (a, n) -> a + n)"
    # a count varies by its own mean; the difference of two counts by twice that, give or take half
    noise = f"greatest({total} / {BLOCKS}, 0.01D)"
    steps = f"aggregate(sequence(1, {BLOCKS - 1}), 0D, (a, i) -> a + power(blocks[i] - blocks[i - 1], 2)) / {BLOCKS - 1}"
    clinics = clinics.withColumn("noise", F.expr(noise)).withColumn("drift", F.expr(f"greatest({steps} / 2 - 1.5 * noise, 0D)"))
    level = F.expr(
        f"""aggregate(slice(blocks, 2, {BLOCKS - 1}), struct(blocks[0] AS level, noise AS error),
            (s, n) -> struct(
                s.level + (n - s.level) * (s.error + drift) / (s.error + drift + noise) AS level,
                noise * (s.error + drift) / (s.error + drift + noise) AS error),
            s -> s.level)"""
    )
    # the pattern's squared distance from none, in units of what chance alone would give per day
    distance = f"aggregate(weekdays, 0D, (a, n) -> a + power(n - {total} / 7, 2)) / greatest({total} / 7, 0.01D)"
    kept = F.expr(f"greatest(1 - 6 / greatest({distance}, 0.01D), 0D)")
    ratio = F.expr(f"weekdays[pmod(7 - ahead, 7)] / greatest({total} / 7, 0.01D)")
    days = clinics.select("*", level.alias("level"), kept.alias("kept"), F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1))).alias("ahead"))
    expected = F.greatest(F.col("level") / FORECAST_DAYS * (1 + F.col("kept") * (ratio - 1)), F.lit(0.0))
    return days.select("location_id", F.date_add(F.lit(cutoff), F.col("ahead")).alias("day"), expected.alias("expected"))


def late_entry_nowcast(spark: SparkSession, base_dir: str, as_of: dt.date = NOWCAST_AS_OF) -> DataFrame:
    """Each clinic's monthly encounters with those still to be entered estimated (chain ladder).

    How much a month's count grows from one month of delay to the next is measured over all clinics
    on the months old enough to tell, and applied to every clinic's younger months.
    """

    def month_number(column: str) -> F.Column:
        return F.year(column) * 12 + F.month(column)

    newest = as_of.year * 12 + as_of.month - 1
    used = table(spark, base_dir, "encounters").where(
        (F.col("encounter_datetime") < F.lit(as_of)) & (F.col("date_created") < F.lit(as_of))
    )
    used = used.select(
        "location_id",
        F.trunc("encounter_datetime", "month").alias("month"),
        (newest - month_number("encounter_datetime")).alias("age"),
        F.greatest(month_number("date_created") - month_number("encounter_datetime"), F.lit(0)).alias("delay"),
    )
    cells = used.groupBy("age", "delay").agg(F.count(F.lit(1)).alias("n"))
    # a cell takes part in the factors of all delays up to its month's age
    reach = cells.where("age > 0").select("n", "delay", F.explode(F.expr("sequence(1, age)")).alias("d"))
    factors = reach.groupBy("d").agg(
        F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n")).otherwise(0)).alias("upto"),
        F.sum(F.when(F.col("delay") < F.col("d"), F.col("n")).otherwise(0)).alias("before"),
    )
    factors = factors.select("d", F.when(F.col("before") > 0, F.col("upto") / F.col("before")).otherwise(1.0).alias("factor"))
    above = Window.orderBy(F.col("d").desc())  # one row per month of delay
    growth = factors.select((F.col("d") - 1).alias("age"), F.product("factor").over(above).alias("growth"))
    entered = used.groupBy("location_id", "month", "age").agg(F.count(F.lit(1)).alias("n_entered"))
    return entered.join(growth, "age", "left").select(
        "location_id", "month", "n_entered", (F.col("n_entered") * F.coalesce("growth", F.lit(1.0))).alias("expected")
    )
