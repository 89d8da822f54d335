"""Operators over events in time: totals up to a moment, and periods of an unchanged status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(moments: DataFrame, facts: DataFrame, by: str, at: str, totals: dict[str, Column]) -> DataFrame:
    """For each different (`by`, `at`) of `moments`, sums over the facts of the same `by` with an earlier `at`.

    Both inputs are laid on one timeline per key, with one row per moment, so no
    moment is ever paired with a fact. The timelines are cut into days: sums run
    within a day, and what the days before add up to is carried over. A day of one
    key has no more rows than it has different moments (86,400 if times are whole
    seconds), however many facts the key has. `totals` names the sums; a sum
    without facts is 0. NULL keys and times are left out.

    The sums within days and those of whole days need the same columns of the
    timelines, so that both read one shuffle of the moments and facts.
    """
    names = [*totals]
    known = facts.select(by, at, *(value.alias(name) for name, value in totals.items()), F.lit(False).alias("_asked"))
    asked = moments.select(by, at, *(F.lit(0).alias(name) for name in names), F.lit(True).alias("_asked"))
    points = (known.unionByName(asked).withColumn("_day", F.to_date(at)).where(F.col(by).isNotNull() & F.col("_day").isNotNull())
              .groupBy(by, "_day", at)
              .agg(F.max("_asked").alias("_asked"), *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names)))

    def earlier(name: str, window) -> Column:
        return F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    days = points.groupBy(by, "_day").agg(F.max("_asked").alias("_asked"), *(F.sum(name).alias(name) for name in names))
    carried = days.select(by, "_day", "_asked", *(earlier(name, Window.partitionBy(by).orderBy("_day")).alias(f"_until_{name}")
                                                  for name in names)).where("_asked").drop("_asked")
    within = Window.partitionBy(by, "_day").orderBy(at)
    return (points.select(by, "_day", at, "_asked", *(earlier(name, within).alias(name) for name in names)).where("_asked")
            .join(carried, [by, "_day"]).select(by, at, *((F.col(name) + F.col(f"_until_{name}")).alias(name) for name in names)))


def status_periods(events: DataFrame, by: str, status: str, at: str) -> DataFrame:
    """Periods of an unchanged status per `by`: (by, status, valid_from, valid_to).

    Of several statuses at the same time the greatest counts, NULL being the
    lowest. Equal statuses in a row form one period (NULL equals NULL), and one that
    returns opens a new period. A period ends where the next one begins; the last
    one has no end. Events without a key are left out; repeated events change nothing.
    """
    order = Window.partitionBy(by).orderBy(at)
    states = events.where(F.col(by).isNotNull()).groupBy(by, at).agg(F.max(status).alias(status))
    before = F.lag(F.struct(status)).over(order)
    changes = states.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col(f"_before.{status}").eqNullSafe(F.col(status)))
    return changes.select(by, status, F.col(at).alias("valid_from"), F.lead(at).over(order).alias("valid_to"))
