"""Readers: inferred and typed CSV, comma-split text lines, catalog tables, SQL views."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.operators import prepare
from carelake.sinks.messages import publish_events
from carelake.sources.tables import ( read_text_fields,
                                     split_text_fields)
from carelake.operators.vitals import decode_vital_messages
from carelake.streaming.transport import FileTopics


def test_text_fields_drop_every_header_line(spark):
    lines = spark.createDataFrame([("a,b",), ('1,"x,y"',), ("a,b",), ("2,z",)], "value string")
    got = [r.fields for r in split_text_fields(lines, "a,b").collect()]
    assert sorted(got) == [["1", '"x', 'y"'], ["2", "z"]]


def test_read_text_fields_from_files(spark, scratch):
    spark.createDataFrame([("h1,h2",), ("3,4",)], "value string").write.mode("overwrite").text(scratch)
    assert [r.fields for r in read_text_fields(spark, scratch, "h1,h2").collect()] == [["3", "4"]]


def test_sql_view_filter_equals_dataframe_filter(spark, small):
    adm = spark.read.parquet(f"{small}/admissions.parquet")
    a = prepare.admissions_of_type(adm, "ELECTIVE").collect()
    b = prepare.admissions_of_type_sql(adm, "ELECTIVE").collect()
    assert sorted(a) == sorted(b) and len(a) > 0


def test_publish_events_round_trip(spark, scratch):
    rows = [(1, None, "2150-01-01 10:00:00", 220045, None, "bpm")]
    df = spark.createDataFrame(rows, "subject_id bigint, icustay_id bigint, charttime string, vital_sign bigint, "
                                     "value float, unit string").withColumn("charttime", F.to_timestamp("charttime"))
    topics = FileTopics(scratch)
    publish_events(df, topics, "patient-vitals")
    text = topics.read(spark, "patient-vitals").select(F.col("value").cast("string")).first()[0]
    assert '"icustay_id":null' in text and '"charttime":"2150-01-01 10:00:00"' in text
    back = decode_vital_messages(topics.read(spark, "patient-vitals")).first()
    assert not back.malformed and back.value is None and back.icustay_id is None
