"""Serving routes, rejects, gauges and the idempotent loader."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from carelake.operators import serving
from carelake.operators.vitals import decode_vital_messages
from carelake.plans import serving as plans
from carelake.streaming import serving as loader
from carelake.streaming.transport import FileTopics

from tests.oracle import rows

LONG = "D" * 256

# Result messages made up for the test, good and bad.
MESSAGES = [
    ("admission-trends", '{"time_window": "2150-01-01 10:00:00", "ADMISSION_TYPE": "URGENT", "total_admissions": 3}'),
    ("admission-trends", '{"time_window": "2150-01-01T10:00:00.000Z", "ADMISSION_TYPE": null, "total_admissions": "4"}'),
    ("admission-trends", '{"time_window": null, "ADMISSION_TYPE": "URGENT", "total_admissions": 5}'),
    ("admission-trends", '{"time_window": "2150-01-01 10:00:00", "ADMISSION_TYPE": "URGENT", "total_admissions": "n/a"}'),
    ("admission-trends", '{"time_window": "2150-01-01 10:00:00", "ADMISSION_TYPE": "URGENT"}'),
    ("admission-trends", '{"time_window": "2150-01-01 10:00:00", "AD'),
    ("admission-trends", '{"time_window": "2150-01-01 10:00:00", "ADMISSION_TYPE": "URGENT", "total_admissions": 2.5}'),
    ("diagnosis-trends", '{"time_window": "2150-01-01 10:00:00", "DIAGNOSIS": "' + LONG + '", "total_admissions": 1}'),
    ("diagnosis-trends", '{"time_window": "2150-01-01 10:00:00", "DIAGNOSIS": "' + LONG[:255] + '", "total_admissions": 1}'),
    ("readmission-anomalies", '{"id": 7, "admission_time": "2150-01-01 10:00:00", "readmission": 1}'),
    ("readmission-anomalies", '{"id": "8", "admission_time": null, "readmission": "1"}'),
    ("readmission-anomalies", '{"id": 9, "admission_time": "2150-01-01 10:00:00", "readmission": "yes"}'),
    ("abnormal-vital-sign", '{"window_start": "2150-01-01T10:00:00.000Z", "window_end": "2150-01-01T10:05:00.000Z", '
                            '"subject_id": "1", "vital_sign": "220045", "alerts_summary": "HR - Abnormal"}'),
    ("abnormal-vital-sign", '{"window_start": "2150-01-01T10:00:00.000Z", "window_end": "2150-01-01T10:05:00.000Z", '
                            '"subject_id": "1", "vital_sign": "220045", "alerts_summary": "HR - Abnormal"}'),
    ("abnormal-vital-sign", 'not json'),
]


def _records(spark):
    records = [(t, 0, i, dt.datetime(2026, 3, 1, 0, 0, i), m.encode()) for i, (t, m) in enumerate(MESSAGES)]
    return spark.createDataFrame(records, "topic string, partition int, offset bigint, timestamp timestamp, value binary")


def test_routes_accept_and_reject(spark):
    msgs = _records(spark)
    trends = serving.accepted_rows(msgs, serving.ROUTES["admission-trends"]).collect()
    assert sorted((r.admission_type or "", r.total_admissions) for r in trends) == [("", 4), ("URGENT", 3), ("URGENT", 5)]
    diag = serving.accepted_rows(msgs, serving.ROUTES["diagnosis-trends"]).collect()
    assert [len(r.diagnosis) for r in diag] == [255]
    anomalies = serving.accepted_rows(msgs, serving.ROUTES["readmission-anomalies"]).collect()
    assert sorted((r.id, r.readmission) for r in anomalies) == [(7, 1), (8, 1)]
    rejected = {r.offset for r in serving.rejected_rows(msgs).collect()}
    assert rejected == {3, 4, 5, 6, 7, 11}


def test_every_routed_message_is_accounted_once(spark, medium):
    accepted = sum(getattr(plans, f).__call__(spark, medium).count() for f in (
        "load_admission_trends_table", "load_location_trends_table", "load_diagnosis_trends_table",
        "load_anomalies_table"))
    rejected = plans.serving_rejects(spark, medium).count()
    routed = spark.read.parquet(f"{medium}/published_messages.parquet").filter(
        F.col("topic") != "abnormal-vital-sign").count()
    assert accepted + rejected == routed


def test_gauges(spark):
    msgs = _records(spark)
    series = serving.alert_series(msgs).collect()
    assert len(series) == 1 and series[0].value == 1
    counts = serving.latest_admission_counts(msgs).collect()
    assert sorted((r.admission_type or "", r.total_admissions) for r in counts) == [("", 4), ("URGENT", 3)]
    decoded = serving.decode_published(msgs).orderBy("offset").collect()
    assert decoded[5].malformed and decoded[14].malformed and not decoded[0].malformed
    assert decoded[1].time_window == dt.datetime(2150, 1, 1, 10, 0) and decoded[1].total_admissions == 4


def test_latest_by_takes_last_arrival(spark):
    arrivals = [("a", 1, dt.datetime(2026, 1, 1, 0, 0, 1), 0, 1), ("a", 2, dt.datetime(2026, 1, 1, 0, 0, 2), 0, 0),
            ("a", 3, dt.datetime(2026, 1, 1, 0, 0, 2), 1, 0), (None, 4, dt.datetime(2026, 1, 1), 0, 0)]
    df = spark.createDataFrame(arrivals, "k string, v int, timestamp timestamp, partition int, offset bigint")
    got = {r.k: r.v for r in serving.latest_by(df, ["k"], "v").collect()}
    assert got == {"a": 3, None: 4}


def test_loader_replay_adds_no_rows(spark, scratch):
    source = FileTopics(f"{scratch}/in")
    msgs = _records(spark)
    for topic in serving.ROUTES:
        source.write_records(msgs, topic)
    root = f"{scratch}/serving"
    q = loader.route_to_tables(spark, source, root, f"{scratch}/ck", database="carelake_serving_test")
    q.awaitTermination()
    first = loader.read_table(spark, root, "admission_trends").count()
    batch = source.read(spark, "admission-trends").unionByName(source.read(spark, "readmission-anomalies"))
    loader.write_batch(batch, 0, root, "carelake_serving_test")
    loader.write_batch(batch, 0, root, "carelake_serving_test")
    assert loader.read_table(spark, root, "admission_trends").count() == first == 3
    assert spark.table("carelake_serving_test.anomalies").count() == 2


class TableServer:
    """Stands in for a database server: DuckDB runs the loader's statements in memory.

    The tables exist before the load, without room for any other column.
    """

    def __init__(self):
        self.db, self.fail = duckdb.connect(), False
        self.db.execute("SET TimeZone = 'UTC'")
        for table, columns in loader.DATABASE_COLUMNS.items():
            self.db.execute(f"CREATE TABLE {table} ({columns})")

    def read(self, spark, table):
        return spark.createDataFrame(self.db.execute(f"SELECT * FROM {table}").fetchall(), loader.TABLE_COLUMNS[table])

    def stage(self, rows, table, staging):
        self.db.execute(f"CREATE OR REPLACE TABLE {staging} ({loader.DATABASE_COLUMNS[table]})")
        if values := [tuple(r) for r in rows.collect()]:
            self.db.executemany(f"INSERT INTO {staging} VALUES (?, ?, ?)", values)

    def run(self, spark, table, statements):
        self.db.execute("BEGIN")
        try:
            for text in statements:
                self.db.execute(text)
                if self.fail and text.startswith("INSERT"):
                    raise ConnectionError
            self.db.execute("COMMIT")
        except Exception:
            self.db.execute("ROLLBACK")
            raise


def test_database_load_accounts_for_every_message(spark, odd, scratch):
    published = spark.read.parquet(f"{odd}/published_messages.parquet").groupBy("topic").count().collect()
    in_topic = {serving.ROUTES[r.topic].table: r["count"] for r in published if r.topic in serving.ROUTES}
    stored = plans.load_serving_database(spark, odd).collect()
    assert {r.table_name: r.loaded_rows + r.rejected_messages for r in stored} == in_topic
    assert [r for r in stored if r.table_name == "anomalies"][0].database == "anomalies_db"
    server = TableServer()
    for _ in range(2):  # the second run finds nothing new
        assert rows(plans.load_serving_database(spark, odd, server, f"{scratch}/load").collect()) == rows(stored)


def test_batch_reaches_an_existing_table_once_and_whole(spark):
    server, refused = TableServer(), []
    target = loader.server_target(server, "load", lambda rows, table, batch_id: refused.append(table))
    batch = spark.createDataFrame([(7, None, 1), (7, None, 1), (8, None, 1)], "id long, admission_time timestamp, readmission int")
    server.fail = True  # after the rows, before the ledger
    with pytest.raises(ConnectionError):
        target(batch, "anomalies", 3)
    assert server.read(spark, "anomalies").count() == 0
    server.fail = False
    for _ in range(2):
        target(batch, "anomalies", 3)
    assert sorted(r.id for r in server.read(spark, "anomalies").collect()) == [7, 7, 8]
    target(batch, "anomalies", 4)
    assert server.read(spark, "anomalies").count() == 6
    target(batch, loader.REJECTS_TABLE, 4)
    assert refused == [loader.REJECTS_TABLE]


def test_loader_with_another_target(spark, scratch):
    source, sent = FileTopics(f"{scratch}/in"), {}
    for topic in serving.ROUTES:
        source.write_records(_records(spark), topic)

    def target(batch, table, batch_id):
        sent[table, batch_id] = batch.count()

    loader.route_to_tables(spark, source, f"{scratch}/unused", f"{scratch}/ck", target=target,
                           topics=["admission-trends", "readmission-anomalies"]).awaitTermination()
    assert sent == {("admission_trends", 0): 3, ("anomalies", 0): 2, ("serving_rejects", 0): 5}
