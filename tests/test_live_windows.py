"""Live window jobs and batch tables: the same result however the stream is cut, and after a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators import serving, trends
from carelake.plans import admissions_stream
from carelake.streaming import admissions, folders
from carelake.streaming.transport import FileTopics, TopicTable
from carelake.streaming.windows import close_windows
from tests.oracle import rows

TOPIC = "patient-admissions"


def _published(spark, sink, topic):
    got = serving.decode_published(sink.read(spark, topic))
    return rows(got.select("time_window", "label", "total_admissions").collect())


@pytest.mark.parametrize("cuts", [(0.5,), (0.01, 0.02, 0.4, 0.99)])
def test_trends_do_not_depend_on_the_batches(spark, medium, scratch, cuts):
    records = spark.read.parquet(f"{medium}/admission_messages.parquet")
    times = [r[0] for r in records.select(F.unix_micros("timestamp")).collect()]
    bounds = [min(times) - 1, *(sorted(times)[int(c * len(times))] for c in cuts), max(times)]
    source, sink = FileTopics(f"{scratch}/in"), FileTopics(f"{scratch}/out")
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        source.write_records(records.filter((F.unix_micros("timestamp") > low) & (F.unix_micros("timestamp") <= high)), TOPIC, i)
        # a new start every time
        admissions.publish_trend(spark, source, sink, "admission-trends", f"{scratch}/ck").awaitTermination()
    want = rows(trends.trend_replay(records, "ADMISSION_TYPE").collect())
    assert want and _published(spark, sink, "admission-trends") == want


def test_a_batch_run_again_changes_nothing(spark, small, scratch):
    records = spark.read.parquet(f"{small}/admission_messages.parquet")
    middle = records.selectExpr("percentile_approx(unix_micros(timestamp), 0.5)").first()[0]
    parts = [records.filter(F.unix_micros("timestamp") <= middle), records.filter(F.unix_micros("timestamp") > middle)]
    rule = admissions.trend_rule("DIAGNOSIS")
    closed = [rows(close_windows(parts[i], i, rule, scratch).collect()) for i in (0, 0, 1, 1)]
    assert closed[0] == closed[1] and closed[2] == closed[3]
    assert len(closed[0] + closed[2]) == trends.trend_replay(records, "DIAGNOSIS").count()
    # nothing but malformed messages: no event time yet, or none that is later
    junk = parts[0].withColumn("value", F.lit(b"{"))
    assert close_windows(junk, 0, rule, f"{scratch}/junk").count() == 0
    assert close_windows(parts[0], 1, rule, f"{scratch}/junk").count() == len(closed[0])
    assert close_windows(junk, 2, rule, f"{scratch}/junk").count() == 0


def test_registered_trend_jobs(spark, odd):
    records = spark.read.parquet(f"{odd}/admission_messages.parquet")
    jobs = admissions_stream
    for job, key in ((jobs.admission_trends_stream, "ADMISSION_TYPE"), (jobs.location_trends_stream, "ADMISSION_LOCATION"),
                     (jobs.diagnosis_trends_stream, "DIAGNOSIS")):
        assert rows(job(spark, odd).collect()) == rows(trends.trend_replay(records, key).collect())
    assert rows(jobs.admission_trends_minute_raw_key(spark, odd).collect()) == rows(trends.trend_replay_raw_key(records).collect())
    fanned = jobs.publish_admission_outputs(spark, odd)
    for topic, key in admissions.TREND_TOPICS.items():
        got = fanned.filter(F.col("topic") == topic).select("time_window", "label", "total_admissions")
        assert rows(got.collect()) == rows(trends.trend_replay(records, key).collect())
    flagged = trends.flagged_admissions(trends.decode_admission_messages(records))
    got = fanned.filter(F.col("topic") == admissions.ANOMALY_TOPIC).select("id", "admission_time", "readmission")
    assert rows(got.collect()) == rows(flagged.collect()) == rows(jobs.flagged_admissions_stream(spark, odd).collect())


def test_merged_batches_give_the_same_table(spark, scratch):
    def total(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    table = folders.BatchFolders(scratch, total, merge_every=3)
    for i in range(11):
        before = folders.BatchFolders(scratch, total, 3).folders(spark)
        for _ in range(1 + (i == 5)):  # one batch that merges is run again
            table.write(spark.createDataFrame([(i % 2, 1), (9, i)], "k int, n long"), i)
        assert len(table.folders(spark)) <= 4
        # what a reader chose before the merge is still there
        assert not before or table._union(spark, before).count()
    assert rows(table.read(spark).collect()) == rows([(0, 6), (1, 5), (9, 55)])


def test_topic_table_in_several_batches(spark, small, scratch):
    records = spark.read.parquet(f"{small}/published_messages.parquet")
    records.repartition(6).write.parquet(f"{scratch}/topics.parquet")
    stream = TopicTable(scratch, "topics", max_bytes_per_trigger=1).read_stream(spark, ["admission-trends"])
    sizes = []
    (stream.writeStream.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True)
     .foreachBatch(lambda df, _: sizes.append(df.count())).start().awaitTermination())
    assert len(sizes) == 6 and sum(sizes) == records.filter("topic = 'admission-trends'").count()
