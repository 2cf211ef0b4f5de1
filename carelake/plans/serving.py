"""Serving-table loads, rejects and gauges over the published result topics.

The loads run the streaming loader (:mod:`carelake.streaming.serving`) over the
whole captured topic table and return what it stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import serving
from carelake.plans.common import raw, serving_target
from carelake.session import use_utc
from carelake.streaming import serving as loader
from carelake.streaming.transport import TopicTable


# Messages of one micro-batch of a load, in bytes of their files.
BATCH_BYTES = 8 << 30


def _topics(folder: str) -> TopicTable:
    return TopicTable(folder, "published_messages", BATCH_BYTES)


def _published(spark: SparkSession, folder: str) -> DataFrame:
    return raw(spark, folder, "published_messages")


def _loaded(spark: SparkSession, folder: str, table: str, topics: list[str]) -> DataFrame:
    """Content of a serving table after the loader went through ``topics``."""
    use_utc(spark)
    root, database = serving_target(spark)
    loader.route_to_tables(spark, _topics(folder), root, f"{root}/_checkpoint",
                           database=database, topics=topics).awaitTermination()
    return spark.table(f"{database}.{table}").drop("batch_id")


def load_admission_trends_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the admission-trend messages and return their serving table."""
    return _loaded(spark, folder, "admission_trends", ["admission-trends"])


def load_location_trends_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the location-trend messages and return their serving table."""
    return _loaded(spark, folder, "location_trends", ["location-trends"])


def load_diagnosis_trends_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the diagnosis-trend messages; a diagnosis over 255 characters is rejected."""
    return _loaded(spark, folder, "diagnosis_trends", ["diagnosis-trends"])


def load_anomalies_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the flagged-admission messages and return the anomalies table."""
    return _loaded(spark, folder, "anomalies", ["readmission-anomalies"])


def serving_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load all routed topics and return the table of the messages their loaders refuse."""
    return _loaded(spark, folder, loader.REJECTS_TABLE, list(serving.ROUTES))


def load_serving_database(spark: SparkSession, folder: str, server: loader.DatabaseServer | None = None,
                          root: str | None = None) -> DataFrame:
    """Load the four routed topics in one run; return the rows and refused messages of each table.

    Rows go to the databases of ``server`` or, without one, to tables in storage.
    ``root`` is the folder of the load's checkpoint, rejects and stored tables, by
    default a new one; a run with the same ``root`` goes on where the last one
    ended. The counts are those of the whole tables.
    """
    use_utc(spark)
    root, database = serving_target(spark, root)
    loader.declare_tables(spark, root, database)
    target = loader.table_target(root, database)
    if server:
        target = loader.server_target(server, database, target)
    loader.route_to_tables(spark, _topics(folder), root, f"{root}/_checkpoint",
                           target=target).awaitTermination()
    refused = spark.table(f"{database}.{loader.REJECTS_TABLE}")
    counts = []
    for route in serving.ROUTES.values():
        stored = server.read(spark, route.table) if server else spark.table(f"{database}.{route.table}")
        name = F.lit(loader.DATABASES[route.table]).alias("database"), F.lit(route.table).alias("table_name")
        counts += [stored.agg(F.count("*").alias("loaded"), F.lit(0).alias("refused")).select(*name, "loaded", "refused"),
                   refused.filter(F.col("topic") == route.topic).agg(F.lit(0).alias("loaded"), F.count("*").alias("refused"))
                   .select(*name, "loaded", "refused")]
    return reduce(DataFrame.unionByName, counts).groupBy("database", "table_name").agg(
        F.sum("loaded").alias("loaded_rows"), F.sum("refused").alias("rejected_messages"))


def decode_published_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Every result message decoded in one pass."""
    return serving.decode_published(_published(spark, folder))


def alert_series_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct published alert tuple marked present."""
    return serving.alert_series(_published(spark, folder))


def latest_admission_counts_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Latest published admission count per type and window."""
    return serving.latest_admission_counts(_published(spark, folder))


def latest_anomalies_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Latest published flag per flagged admission and admission time."""
    return serving.latest_anomalies(_published(spark, folder))
