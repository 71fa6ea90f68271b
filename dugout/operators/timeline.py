"""Operators over time: latest known values, unbroken runs, and counts of what is under way."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(moments: DataFrame, known: DataFrame, keys: Sequence[str], time: str, values: Sequence[str]) -> DataFrame:
    """As-of join: each row of ``moments`` with the values last known at its time, and since when (``known_<time>``).

    ``known`` has at most one row for each key and time.  Both tables go through one sorted pass for each key, in which the
    last known values are carried forward; a time's own values count for it.  Nothing known yet gives NULL.  NULL
    keys are a key like any other; a NULL time comes before all others.
    """
    value = F.struct(F.col(time).alias(f"known_{time}"), *values)
    both = (moments.select(*keys, time, F.lit(None).alias("known"), F.lit(True).alias("asked"))
            .unionByName(known.select(*keys, time, value.alias("known"), F.lit(False).alias("asked"))))
    so_far = Window.partitionBy(*keys).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("known", F.last("known", ignorenulls=True).over(so_far)).filter("asked")
            .select(*keys, time, f"known.known_{time}", *[f"known.{v}" for v in values]))


def unbroken_runs(rows: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """(keys, first, last, length) of each series of consecutive whole numbers that a key has.

    Repeated numbers count once and NULL numbers not at all.
    """
    numbers = rows.filter(F.col(number).isNotNull()).select(*keys, number).distinct()
    # Within a run, the number and its rank rise together, so their difference names the run.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(number))
    return (numbers.withColumn("run", F.col(number) - rank).groupBy(*keys, "run")
            .agg(F.min(number).alias("first"), F.max(number).alias("last"), F.count("*").alias("length")).drop("run"))


def merged_periods(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """(key, start, end) with the overlapping periods of a key made one.  Periods without both ends, or that end before
    they start, are left out."""
    periods = periods.select(key, start, end).filter(F.col(start) <= F.col(end)).distinct()
    earlier = Window.partitionBy(key).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(key).orderBy(start, end).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.coalesce(F.col(start) > F.max(end).over(earlier), F.lit(True)).cast("int")
    return (periods.withColumn("opens", opens).withColumn("part", F.sum("opens").over(so_far))
            .groupBy(key, "part").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("part"))


def active_by_day(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """(day, active): how many keys have a period that covers the day, for every day from the first start to the last end.

    Each merged period is two changes, at its first day and after its last one, which are added up by day before they
    are moved; no period is spread over its days.  The running total is taken in two levels, over months and then
    within each month, so tasks share the days.
    """
    merged = merged_periods(periods, key, start, end)
    changes = (merged.select(F.inline(F.array(
        F.struct(F.col(start).alias("day"), F.lit(1).alias("change")), F.struct(F.date_add(end, 1).alias("day"), F.lit(-1).alias("change")))))
        .groupBy("day").agg(F.sum("change").alias("change")).withColumn("month", F.trunc("day", "month")))
    # One row for each month that the periods span, with the total before it.
    span = merged.agg(F.min(start).alias("first"), F.max(end).alias("last")).filter("first is not null")
    months = span.select("first", "last", F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))).alias("month"))
    sums = changes.groupBy("month").agg(F.sum("change").alias("month_change"))
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # months only, whatever the number of rows
    months = months.join(sums, "month", "left").withColumn("active_before", F.coalesce(F.sum("month_change").over(before), F.lit(0)))
    days = months.select("month", "active_before", F.explode(F.sequence(F.greatest("month", "first"), F.least(F.last_day("month"), "last"))).alias("day"))
    within = Window.partitionBy("month").orderBy("day")
    return (days.join(changes.drop("month"), "day", "left")
            .select("day", (F.col("active_before") + F.coalesce(F.sum("change").over(within), F.lit(0))).alias("active")))
