"""Sessions: days of one key that lie close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_starts(rows: DataFrame, key: str, day: str, gap: int) -> DataFrame:
    """``(key, day, session_start)`` for every distinct day; more than ``gap`` days without a row end a session.

    Only distinct days are put in order.  Their number is bounded by the calendar,
    so a key that holds a large share of all rows is no more work than others.
    """
    in_order = Window.partitionBy(key).orderBy(day)
    near = F.datediff(day, F.lag(day).over(in_order)) <= gap
    start = F.when(near, None).otherwise(F.col(day))  # the first day has none before it
    return (
        rows.select(key, day)
        .distinct()
        .withColumn("session_start", start)
        .withColumn("session_start", F.last("session_start", ignorenulls=True).over(in_order))
    )
