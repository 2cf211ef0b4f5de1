"""Windows that close by the arrival-order watermark, one micro-batch after another.

Spark's own watermark moves between micro-batches, so what counts as late
depends on how a stream is cut. Here every message is judged by those that
arrived before it, in its own batch or an earlier one: a batch starts from the
latest event time of the batches before it, and from the counts of the windows
that were still open. Both are kept in one small table per batch. The published
windows are therefore the same for every way to cut the stream, and a batch that
is run again, after a restart, gives the same messages and the same table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.messages import encode_messages
from carelake.operators.watermark import interval_seconds, late_flags, with_arrival_watermark
from carelake.session import checkpointed
from carelake.streaming.transport import trigger_options


@dataclass(frozen=True)
class WindowRule:
    """What a job counts per window.

    ``prepare`` decodes records, row by row, into rows with their arrival key,
    ``malformed``, the event time ``time_col`` and their ``window_end``.
    ``count`` turns rows that are in time into (window_end, ``keys``, n).
    ``message`` makes the published columns from the counts of closed windows,
    and ``encoding`` holds options of their JSON.
    """

    time_col: str
    delay: str
    keys: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame]
    count: Callable[[DataFrame], DataFrame]
    message: Callable[[DataFrame], DataFrame]
    encoding: dict = field(default_factory=dict)


def window_start(size: str) -> Column:
    """Start of the windows that end at ``window_end``."""
    return F.timestamp_micros(F.unix_micros("window_end") - interval_seconds(size) * 1_000_000)


def close_windows(batch: DataFrame, batch_id: int, rule: WindowRule, path: str) -> DataFrame:
    """The windows that close with this batch; what stays open goes to ``path``.

    The state after a batch is the folder ``batch=<id>``: the open windows, and a
    row without a window for the latest event time. Only the state of the batch
    before is read.
    """
    spark = batch.sparkSession
    since, before = None, None
    if batch_id:
        before = spark.read.parquet(f"{path}/batch={batch_id - 1}")
        since = before.filter("window_end IS NULL").first()["latest"]
    keep = ~F.col("malformed") & F.col(rule.time_col).isNotNull()
    judged = late_flags(with_arrival_watermark(batch, rule.time_col, rule.delay, prepare=rule.prepare, keep=keep, since=since))
    latest = judged.agg(F.max(F.unix_micros(rule.time_col))).first()[0]
    latest = max((x for x in (latest, since) if x is not None), default=None)
    counts = rule.count(judged.filter("NOT late")).select("window_end", *rule.keys, "n")
    if before is not None:
        counts = counts.unionByName(before.filter("window_end IS NOT NULL").drop("latest"))
    counts = checkpointed(counts.groupBy("window_end", *rule.keys).agg(F.sum("n").alias("n")))
    watermark = F.timestamp_micros(F.lit(latest).cast("long") - interval_seconds(rule.delay) * 1_000_000)
    closed = F.coalesce(F.col("window_end") <= watermark, F.lit(False))
    carried = spark.range(1).select(F.lit(latest).cast("long").alias("latest"))
    (counts.filter(~closed).unionByName(carried, allowMissingColumns=True)
     .write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))
    return counts.filter(closed)


def publish_closed_windows(stream: DataFrame, rule: WindowRule, sink, topic: str, checkpoint: str,
                           trigger: str | None = None) -> StreamingQuery:
    """Start the job that publishes each window to ``topic`` once, when it closes.

    A batch that is run again replaces its own messages in a topic folder; a
    broker gets them a second time.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        closed = close_windows(batch, batch_id, rule, f"{checkpoint}/windows")
        sink.write_batch(encode_messages(rule.message(closed), **rule.encoding), topic, batch_id)

    return (stream.writeStream.option("checkpointLocation", f"{checkpoint}/stream").foreachBatch(step)
            .trigger(**trigger_options(trigger)).start())
