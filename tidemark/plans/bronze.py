"""Bronze: keyed tables with lineage built from delivered feeds.

:func:`bronze_table` computes the bronze table of a feed after every batch up
to an instant, in one pass (see ``tidemark.operators.keyed_state``).  The
stored, restartable batch job lives in ``tidemark.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import keyed_state as ks
from tidemark.sources.spec import FeedSpec
from tidemark.sources.feeds import read_feed


def stamped_feed(
    spark: SparkSession, feed_dir: str, spec: FeedSpec, received_after=None, received_until=None
) -> DataFrame:
    """Every delivered line with lineage, repeats included."""
    rows = read_feed(spark, feed_dir, spec, received_after, received_until)
    return ks.stamp_lineage(rows, spec.columns, spec.name)


def classified_feed(
    spark: SparkSession, feed_dir: str, spec: FeedSpec, received_until=None
) -> DataFrame:
    """Outcome of every (key, batch) of the feed, applied in arrival order."""
    return ks.classify_batches(
        stamped_feed(spark, feed_dir, spec, received_until=received_until), spec.key, spec.columns
    )


def bronze_table(
    spark: SparkSession, feed_dir: str, spec: FeedSpec, received_until=None
) -> DataFrame:
    """The bronze table after all batches received at or before ``received_until``."""
    return ks.latest_state(
        classified_feed(spark, feed_dir, spec, received_until), spec.columns, spec.name
    )
