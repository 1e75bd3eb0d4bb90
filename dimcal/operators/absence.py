"""Calendar dates as bits: which days of a month a person was on leave, or belonged somewhere.

A range of dates becomes one row per month it touches, with bit k set for day k + 1. Joining bits
removes overlaps and copies, and is combined before the shuffle, so a person with very many
ranges costs one row per month and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Monday to Friday as bits, over the six weeks that a month can touch, from a Monday on.
_WEEKDAY_BITS = sum(0b11111 << 7 * week for week in range(6))


def working_dates() -> Column:
    """The Monday-to-Friday dates of ``month`` as bits."""
    return F.expr(f"shiftright({_WEEKDAY_BITS}L, weekday(month))")


def by_month(ranges: DataFrame, first: str = "first", last: str = "last") -> DataFrame:
    """Each row once per ``month`` between its two dates, with the dates in it as bits, ``days``."""
    days = f"""shiftleft(1L, day(least({last}, last_day(month))))
      - shiftleft(1L, day(greatest({first}, month)) - 1)"""
    months = f"sequence(trunc({first}, 'MM'), {last}, interval 1 month)"
    return (
        ranges.where(f"{first} <= {last}")
        .withColumn("month", F.explode(F.expr(months)))
        .withColumn("days", F.expr(days))
    )


def leave_dates(spans: DataFrame) -> DataFrame:
    """The dates (``days``) of every ``empid`` and ``month`` that at least one leave covers.

    A leave covers its first to its last date whole. Open leaves and those entered backwards
    cover nothing.
    """
    leaves = spans.where("kind = 'leave'").select(
        "empid", F.to_date("start_at").alias("first"), F.to_date("end_at").alias("last")
    )
    return by_month(leaves).groupBy("empid", "month").agg(F.bit_or("days").alias("days"))
