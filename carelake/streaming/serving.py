"""Serving loader and gauges over the result topics.

The loader reads the four routed topics in one stream and, per micro-batch,
appends each route's accepted rows to its serving table and the refused
messages to ``serving_rejects``. Tables are Parquet folders with one
``batch_id=<n>`` sub-folder per micro-batch: a redelivered batch overwrites
its own sub-folder, so replaying it adds no rows. Catalog tables are declared
over the folders when missing. :func:`server_target` sends the rows to a
database server instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.operators import serving
from carelake.operators.vitals import decode_vital_messages
from carelake.streaming.folders import BatchFolders

REJECTS_TABLE = "serving_rejects"

TABLE_COLUMNS = {
    "admission_trends": "time_window TIMESTAMP, admission_type STRING, total_admissions BIGINT",
    "location_trends": "time_window TIMESTAMP, admission_location STRING, total_admissions BIGINT",
    "diagnosis_trends": "time_window TIMESTAMP, diagnosis STRING, total_admissions BIGINT",
    "anomalies": "id BIGINT, admission_time TIMESTAMP, readmission INT",
    REJECTS_TABLE: "topic STRING, `partition` INT, `offset` BIGINT, value STRING",
}

# Database and column types of each serving table on a database server.
DATABASES = {"admission_trends": "admission_db", "location_trends": "location_db",
             "diagnosis_trends": "diagnosis_db", "anomalies": "anomalies_db"}
DATABASE_COLUMNS = {
    "admission_trends": "time_window TIMESTAMP, admission_type VARCHAR(255), total_admissions BIGINT",
    "location_trends": "time_window TIMESTAMP, admission_location VARCHAR(255), total_admissions BIGINT",
    "diagnosis_trends": "time_window TIMESTAMP, diagnosis VARCHAR(255), total_admissions BIGINT",
    "anomalies": "id BIGINT, admission_time TIMESTAMP, readmission INT",
}
# Where a database notes which batches it holds.
LEDGER = "loaded_batches"


def _location(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def declare_tables(spark: SparkSession, root: str, database: str = "carelake_serving") -> None:
    """Create the serving tables over their folders if they are missing.

    A database holds the tables of one serving folder: a table that already
    exists over another folder is an error rather than a silent mismatch.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/_catalog'")
    for table, cols in TABLE_COLUMNS.items():
        name = f"{database}.{table}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}, batch_id BIGINT) "
            f"USING parquet PARTITIONED BY (batch_id) LOCATION '{root}/{table}'")
        location = _location(spark, name)
        if location and location.rstrip("/").removeprefix("file:") != f"{root}/{table}".removeprefix("file:"):
            raise ValueError(f"{name} already lives at {location}, not under {root}")


BACKFILL_BATCH = -1


def append_rows(rows: DataFrame, root: str, table: str, batch_id: int,
                database: str = "carelake_serving") -> None:
    """Append one batch of rows to a serving table; writing the same batch id again
    replaces that batch instead of adding rows."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(f"{root}/{table}/batch_id={batch_id}")
    spark.sql(f"ALTER TABLE {database}.{table} ADD IF NOT EXISTS PARTITION (batch_id={batch_id})")


# Takes the rows of one table, its name and the id of their micro-batch.
Target = Callable[[DataFrame, str, int], None]


def table_target(root: str, database: str = "carelake_serving") -> Target:
    """Rows go to the serving tables under ``root``."""
    return lambda rows, table, batch_id: append_rows(rows, root, table, batch_id, database)


@dataclass(frozen=True)
class DatabaseServer:
    """A database server that Spark reaches through JDBC.

    ``url`` comes without a database name, as in ``jdbc:postgresql://host:5432``;
    ``properties`` hold the caller's user, password and driver class.
    """

    url: str
    properties: dict[str, str] = field(repr=False)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(f"{self.url}/{DATABASES[table]}", table, properties=self.properties)

    def stage(self, rows: DataFrame, table: str, staging: str) -> None:
        """Replace the table ``staging``, in the database of ``table``, by ``rows``."""
        (rows.write.mode("overwrite").option("createTableColumnTypes", DATABASE_COLUMNS[table])
         .jdbc(f"{self.url}/{DATABASES[table]}", staging, properties=self.properties))

    def run(self, spark: SparkSession, table: str, statements: Sequence[str]) -> None:
        """Run statements in the database of ``table`` as one transaction.

        ``properties`` must name the ``driver``, which Spark's class loader knows.
        """
        jvm = spark._jvm
        settings = jvm.java.util.Properties()
        for name, value in self.properties.items():
            settings.setProperty(name, value)
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        connection = loader.loadClass(self.properties["driver"]).newInstance().connect(f"{self.url}/{DATABASES[table]}", settings)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for text in statements:
                statement.execute(text)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def server_target(server: DatabaseServer, load: str, rejects: Target) -> Target:
    """Accepted rows go to the databases of ``server``, refused messages to ``rejects``.

    Tables that exist are filled as they are; missing ones are created. Spark
    first writes a batch, in parallel, to a staging table. One transaction then
    moves it and notes it in the database's ledger, so a batch is there whole or
    not at all, and one that is delivered again adds nothing. ``load`` names this
    loader; two that run at once need different names.
    """
    def send(rows: DataFrame, table: str, batch_id: int) -> None:
        if table == REJECTS_TABLE:
            rejects(rows, table, batch_id)
            return
        columns, staging = ", ".join(rows.columns), f"{table}_staging_{load}"
        batch = f"'{load}/{table}/{batch_id}'"
        new = f"NOT EXISTS (SELECT 1 FROM {LEDGER} WHERE batch = {batch})"
        server.stage(rows, table, staging)
        # some databases end a transaction at CREATE TABLE, so those come first
        server.run(rows.sparkSession, table, [
            f"CREATE TABLE IF NOT EXISTS {table} ({DATABASE_COLUMNS[table]})",
            f"CREATE TABLE IF NOT EXISTS {LEDGER} (batch VARCHAR(255) PRIMARY KEY)",
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} WHERE {new}",
            f"INSERT INTO {LEDGER} (batch) SELECT {batch} WHERE {new}",
            f"DELETE FROM {staging}"])

    return send


def load_batch(batch: DataFrame, batch_id: int, target: Target, topics: Sequence[str] = tuple(serving.ROUTES)) -> None:
    """Send the accepted rows of each topic, and the refused messages, to ``target``.

    Messages are parsed once, and what is kept for the five writes is the typed rows.
    """
    routes = [serving.ROUTES[t] for t in topics]
    typed = serving.routed_rows(batch, routes).persist()
    try:
        for route in routes:
            target(typed.filter(F.col(route.table).isNotNull()).select(f"{route.table}.*"), route.table, batch_id)
        target(typed.filter("refused").select("topic", "partition", "offset", "value"), REJECTS_TABLE, batch_id)
    finally:
        typed.unpersist()


def write_batch(batch: DataFrame, batch_id: int, root: str, database: str = "carelake_serving") -> None:
    """Load one micro-batch of routed messages into the serving tables; idempotent per batch id."""
    load_batch(batch, batch_id, table_target(root, database))


TREND_TABLES = {
    "ADMISSION_TYPE": ("admission_trends", "admission_type"),
    "ADMISSION_LOCATION": ("location_trends", "admission_location"),
    "DIAGNOSIS": ("diagnosis_trends", "diagnosis"),
}


def append_trend_backfill(trends: DataFrame, key: str, root: str,
                          database: str = "carelake_serving") -> DataFrame:
    """Append a batch trend backfill to its serving table as its own batch (a rerun
    replaces it) and return the table's backfill rows under the trend's names."""
    spark = trends.sparkSession
    table, column = TREND_TABLES[key]
    declare_tables(spark, root, database)
    append_rows(trends.select("time_window", F.col(key).alias(column), "total_admissions"),
                root, table, BACKFILL_BATCH, database)
    stored = spark.table(f"{database}.{table}").filter(F.col("batch_id") == BACKFILL_BATCH)
    return stored.select("time_window", F.col(column).alias(key), "total_admissions")


def route_to_tables(spark: SparkSession, source, root: str, checkpoint: str,
                        trigger: str | None = None, database: str = "carelake_serving",
                    topics: Sequence[str] = tuple(serving.ROUTES), target: Target | None = None) -> StreamingQuery:
    """Start the loader over the routed ``topics`` from the earliest offset.

    Without a ``target`` the rows go to the serving tables under ``root``.
    """
    if target is None:
        declare_tables(spark, root, database)
        target = table_target(root, database)
    stream = source.read_stream(spark, list(topics))
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: load_batch(df, batch_id, target, topics))
    )
    if trigger in (None, "availableNow"):
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Content of a serving table (every batch)."""
    return spark.read.parquet(f"{root}/{table}").drop("batch_id")


def _latest(rows: DataFrame, labels: Sequence[str], value: str) -> DataFrame:
    return rows.groupBy(*labels).agg(F.max_by(value, "arrival").alias(value), F.max("arrival").alias("arrival"))


def _gauge(path: str, labels: Sequence[str], value: str) -> BatchFolders:
    return BatchFolders(path, lambda rows: _latest(rows, labels, value))


def write_gauge(stream: DataFrame, labels: Sequence[str], value: str, path: str, checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    """Keep the latest ``value`` per label tuple as a changelog, one folder per batch.

    Each micro-batch is reduced on its own and stored with the arrival key of its
    latest row, so the query holds no state; :func:`read_gauge` gives the
    current values.
    """
    table = _gauge(path, labels, value)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(_latest(batch.withColumn("arrival", serving.arrival_key()), labels, value), batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger in (None, "availableNow") \
        else writer.trigger(processingTime=trigger)
    return writer.start()


def read_gauge(spark: SparkSession, path: str, labels: Sequence[str], value: str) -> DataFrame:
    """Current value per label tuple: that of the last arrival."""
    return _gauge(path, labels, value).read(spark).drop("arrival")


def start_latest_vitals(spark: SparkSession, source, path: str, checkpoint: str,
                        trigger: str | None = None) -> StreamingQuery:
    """Keep the latest value per (icustay_id, vital_sign, unit, charttime) of the
    vital-sign topic as a gauge changelog under ``path``."""
    decoded = decode_vital_messages(source.read_stream(spark, ["patient-vitals"]))
    ok = decoded.filter(~F.col("malformed"))
    return write_gauge(ok, VITAL_LABELS, "value", path, checkpoint, trigger)


def start_latest_admission_counts(spark: SparkSession, source, path: str, checkpoint: str,
                                  labels=("admission_type", "time_window"),
                                  trigger: str | None = None) -> StreamingQuery:
    """Keep the latest published admission count per label tuple (by default type
    and window; ``labels=("admission_type",)`` keeps one value per type)."""
    parsed = serving.with_variant(source.read_stream(spark, ["admission-trends"])).filter(serving.is_object())
    rows = parsed.select(
        "timestamp", "partition", "offset",
        serving.as_text("ADMISSION_TYPE").alias("admission_type"),
        serving.as_time("time_window").alias("time_window"),
        serving.as_integer("total_admissions").alias("total_admissions"),
    ).filter(F.col("time_window").isNotNull() & F.col("total_admissions").isNotNull())
    return write_gauge(rows, labels, "total_admissions", path, checkpoint, trigger)


VITAL_LABELS = ["icustay_id", "vital_sign", "unit", "charttime"]


def start_latest_anomalies(spark: SparkSession, source, path: str, checkpoint: str,
                           trigger: str | None = None) -> StreamingQuery:
    """Keep the latest published flag per (hadm_id, admission time) as a gauge changelog."""
    parsed = serving.with_variant(source.read_stream(spark, ["readmission-anomalies"])).filter(serving.is_object())
    rows = parsed.select(
        "timestamp", "partition", "offset",
        serving.as_integer("id").alias("hadm_id"),
        serving.as_time("admission_time").alias("time_window"),
        serving.as_integer("readmission").try_cast("int").alias("readmission"),
    ).filter(F.col("hadm_id").isNotNull() & F.col("time_window").isNotNull() & F.col("readmission").isNotNull())
    return write_gauge(rows, ["hadm_id", "time_window"], "readmission", path, checkpoint, trigger)


def start_alert_series(spark: SparkSession, source, path: str, checkpoint: str,
                       trigger: str | None = None) -> StreamingQuery:
    """Mark every distinct published alert tuple present (value 1), fed from the
    alert job's topic as its own query. The tuples of each micro-batch are stored
    once; :func:`read_alert_series` counts those of several batches once."""
    names = ["window_start", "window_end", "subject_id", "vital_sign", "alerts_summary"]
    parsed = serving.with_variant(source.read_stream(spark, ["abnormal-vital-sign"])).filter(serving.is_object())
    series = parsed.select(*[serving.as_text(n).alias(n) for n in names])
    table = BatchFolders(path, DataFrame.distinct)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.distinct(), batch_id)

    writer = series.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger in (None, "availableNow") \
        else writer.trigger(processingTime=trigger)
    return writer.start()


def read_alert_series(spark: SparkSession, path: str) -> DataFrame:
    """Every alert tuple seen so far, marked present."""
    return BatchFolders(path, DataFrame.distinct).read(spark).withColumn("value", F.lit(1))
