"""Arrival-order event-time watermarks, computed in batch.

A message's watermark is the largest event time among the messages that
arrived before it, less a delay; a message whose window ends at or before
that watermark is late. Replaying a topic this way gives the result an
event-time stream job emits when every message is its own step, and it is
what the batch accounting of late and still-open messages is built on.

The running maximum over the whole arrival order is computed without a
single-partition window: the messages are range-partitioned by arrival key,
each range computes its own running maximum, and a small table of per-range
maxima (one row per range, a number bounded by the partition count) carries
the maximum of all earlier ranges. The ranged rows are checkpointed once, so
both passes read the same ranges and the lineage is cut there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import checkpointed, shuffle_partitions

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def interval_seconds(interval: str) -> int:
    """Seconds in an interval such as ``"10 minutes"`` or ``"1 hour"``."""
    amount, unit = interval.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(float(amount) * scale)


def _interval_micros(delay: str) -> int:
    return interval_seconds(delay) * 1_000_000


def with_arrival_watermark(
    df: DataFrame,
    event_col: str,
    delay: str,
    order: Sequence[str] = ARRIVAL_ORDER,
    ranges: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    keep: Column | None = None,
    since: int | None = None,
) -> DataFrame:
    """Add ``watermark`` (before this message; null for the first arrival) and
    ``final_watermark`` (largest event time overall, less ``delay``).

    ``prepare`` is a row-by-row step (such as decoding the payload) applied
    after the rows are range-partitioned on the raw arrival keys: the range
    bounds are then sampled from cheap columns, and the step runs once per
    row, spread over the ranges. ``keep`` selects the rows that take part;
    rows with a null ``event_col`` must be left out: they neither move the
    watermark nor count. ``since`` is the latest event time, in epoch
    microseconds, of messages that arrived before all of ``df``.
    """
    n = ranges or shuffle_partitions(df.sparkSession)
    delay_us = _interval_micros(delay)
    ranged = df.repartitionByRange(n, *[F.col(c).asc() for c in order])
    if prepare is not None:
        ranged = prepare(ranged)
    # The filter comes after the range id so it is not pushed below the shuffle.
    ranged = ranged.withColumn("_range", F.spark_partition_id())
    if keep is not None:
        ranged = ranged.filter(keep)
    ranged = checkpointed(ranged)
    event_us = F.unix_micros(F.col(event_col))
    prior = Window.partitionBy("_range").orderBy(*[F.col(c).asc() for c in order]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_prior", F.max(event_us).over(prior))
    per_range = ranged.groupBy("_range").agg(F.max(event_us).alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(
        "_range",
        F.max("_range_max").over(earlier).alias("_carry"),
        F.max("_range_max").over(Window.partitionBy(F.lit(1))).alias("_final"),
    )
    # The carry table has one row per range: its size is the range count.
    joined = within.join(F.broadcast(carry), "_range", "left")
    earlier_rows = F.lit(since).cast("long")
    latest_before = F.greatest("_prior", "_carry", earlier_rows)
    return joined.withColumns({
        "watermark": F.timestamp_micros(latest_before - F.lit(delay_us)),
        "final_watermark": F.timestamp_micros(F.greatest("_final", earlier_rows) - F.lit(delay_us)),
    }).drop("_range", "_prior", "_carry", "_final")


def late_flags(df: DataFrame, window_end_col: str = "window_end") -> DataFrame:
    """Add ``late`` (window ended at or before the message's watermark) and
    ``closed`` (window ended at or before the final watermark)."""
    end = F.col(window_end_col)
    return df.withColumns({
        "late": F.coalesce(end <= F.col("watermark"), F.lit(False)),
        "closed": F.coalesce(end <= F.col("final_watermark"), F.lit(False)),
    })
