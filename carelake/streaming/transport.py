"""Message transports for the streaming jobs.

A transport reads topics as a stream of broker records
(``topic, partition, offset, timestamp, value``) and publishes a DataFrame
holding a binary ``value`` column to a topic.

* :class:`KafkaTopics` uses Spark's Kafka source and sink (the connector
  package must be on the classpath).
* :class:`FileTopics` keeps each topic as a folder of Parquet files with the
  same columns, one sub-folder per micro-batch, so a replayed batch replaces
  its own files instead of adding rows. It serves tests, backfills and
  clusters without a broker.
* :class:`TopicTable` streams records that were captured in one Parquet table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.sources.schemas import MESSAGES
from carelake.sources.tables import table_path

# Offsets of one batch in one partition; Spark numbers the rows of a task below this.
_BATCH_STRIDE = 1 << 33


def trigger_options(trigger: str | None) -> dict:
    """Arguments of ``trigger()``: an interval, or by default one pass over what there is."""
    if trigger is None or trigger == "availableNow":
        return {"availableNow": True}
    return {"processingTime": trigger}


class FileTopics:
    """Topics as Parquet folders under ``root`` (``root/<topic>/batch=<id>/``)."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def topic_path(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    def read_stream(self, spark: SparkSession, topics: Sequence[str], max_files_per_trigger: int | None = None,
                    starting: str = "earliest") -> DataFrame:
        """Stream every record of ``topics`` from the earliest file, whatever ``starting`` says."""
        frames = []
        for topic in topics:
            reader = spark.readStream.schema(MESSAGES)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            frames.append(reader.parquet(self.topic_path(topic)).select(*MESSAGES.fieldNames()))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read(self, spark: SparkSession, topic: str | Sequence[str]) -> DataFrame:
        """Batch read of the records of one or more topics."""
        names = [topic] if isinstance(topic, str) else list(topic)
        frames = [spark.read.schema(MESSAGES).parquet(self.topic_path(t)).select(*MESSAGES.fieldNames())
                  for t in names]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def write_batch(self, df: DataFrame, topic: str, batch_id: int) -> None:
        """Publish one micro-batch with one writer per partition of ``df``.

        A record keeps the number of its partition, and offsets grow with the
        batch id, so (partition, offset) is unique and arrival order is
        (timestamp, partition, offset). Rewriting a batch replaces its files.
        """
        in_task = F.monotonically_increasing_id().bitwiseAND(F.lit(_BATCH_STRIDE - 1))
        records = df.select("value").withColumns({
            "topic": F.lit(topic),
            "partition": F.spark_partition_id(),
            "offset": F.lit(batch_id * _BATCH_STRIDE) + in_task,
            "timestamp": F.current_timestamp(),
        }).select(*MESSAGES.fieldNames())
        records.write.mode("overwrite").parquet(
            f"{self.topic_path(topic)}/batch={batch_id}")

    def write(self, df: DataFrame, topic: str) -> None:
        """Publish a static DataFrame as one batch."""
        self.write_batch(df, topic, 0)

    def write_records(self, records: DataFrame, topic: str, batch_id: int = 0) -> None:
        """Store captured broker records as they are (offsets and times kept)."""
        records.filter(F.col("topic") == topic).select(*MESSAGES.fieldNames()).write.mode("overwrite") \
            .parquet(f"{self.topic_path(topic)}/batch={batch_id}")

    def write_stream(self, df: DataFrame, topic: str, checkpoint: str, output_mode: str = "append",
                     trigger: str | None = None, query_name: str | None = None) -> StreamingQuery:
        writer = (
            df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: self.write_batch(batch, topic, batch_id))
            .trigger(**trigger_options(trigger))
        )
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()


class TopicTable:
    """Captured records of one or more topics in the table ``name`` of ``folder``; read only.

    A micro-batch takes whole files, up to ``max_bytes_per_trigger`` in size,
    or everything there is if no limit is given.
    """

    def __init__(self, folder: str, name: str, max_bytes_per_trigger: int | None = None):
        self.max_bytes_per_trigger = max_bytes_per_trigger
        # as a pattern, the path may lead to one file or to a folder of files
        self.path = table_path(folder, f"{{{name}}}")

    def read_stream(self, spark: SparkSession, topics: Sequence[str], **_: object) -> DataFrame:
        """Stream every record of ``topics`` from the first one."""
        reader = spark.readStream.schema(MESSAGES)
        if self.max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_trigger)
        return reader.parquet(self.path).filter(F.col("topic").isin(list(topics)))


class KafkaTopics:
    """Topics on a Kafka cluster; ``options`` are passed to the source and sink
    (``kafka.bootstrap.servers``, security settings from the caller)."""

    def __init__(self, options: dict[str, str], max_offsets_per_trigger: int | None = None):
        self.options = dict(options)
        self.max_offsets_per_trigger = max_offsets_per_trigger

    def read_stream(self, spark: SparkSession, topics: Sequence[str], starting: str = "earliest",
                    **_: object) -> DataFrame:
        reader = (
            spark.readStream.format("kafka").options(**self.options)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting)
            .option("failOnDataLoss", "false")
        )
        if self.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", self.max_offsets_per_trigger)
        return reader.load().select(*MESSAGES.fieldNames())

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return (spark.read.format("kafka").options(**self.options).option("subscribe", topic)
                .option("startingOffsets", "earliest").load().select(*MESSAGES.fieldNames()))

    def write_batch(self, df: DataFrame, topic: str, batch_id: int) -> None:
        """Publish one micro-batch; one that is run again is sent again."""
        self.write(df, topic)

    def write(self, df: DataFrame, topic: str) -> None:
        df.select("value").write.format("kafka").options(**self.options).option("topic", topic).save()

    def write_stream(self, df: DataFrame, topic: str, checkpoint: str, output_mode: str = "append",
                     trigger: str | None = None, query_name: str | None = None) -> StreamingQuery:
        writer = (
            df.select("value").writeStream.format("kafka").options(**self.options)
            .option("topic", topic).option("checkpointLocation", checkpoint)
            .outputMode(output_mode).trigger(**trigger_options(trigger))
        )
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()
