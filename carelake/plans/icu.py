"""Intensive-care jobs: curated charting, first-day vital signs, bed occupancy, monitoring load and discharge checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelake.functions.dates import window_end
from carelake.operators import vitals
from carelake.plans.common import distinct, raw
from carelake.plans.warehouse import clean_icustays
from carelake.session import scratch_dir
from carelake.sinks.files import write_clustered, write_csv

READING_KEYS = ("SUBJECT_ID", "HADM_ID", "ICUSTAY_ID", "ITEMID", "CHARTTIME")


def clean_chartevents(spark: SparkSession, folder: str, path: str | None = None, files: int | None = None) -> DataFrame:
    """Bedside readings of ICU stays that have all keys and a value, copies removed.

    Written under ``path`` (by default a new folder under the shared checkpoint
    folder), replacing earlier output: to ``parquet``, ordered by item and time so
    that jobs on few items read few row groups, and from there to ``csv`` with a
    header. Returns the Parquet table. Columns pass through unchanged.
    """
    present = F.lit(True)
    for key in READING_KEYS:
        present = present & F.col(key).isNotNull()
    number = F.col("VALUENUM").isNotNull() & ~F.isnan("VALUENUM")
    curated = distinct(spark, folder, "chartevents", present & (F.col("VALUE").isNotNull() | number))
    path = path or scratch_dir(spark, "chartevents")
    write_clustered(curated, f"{path}/parquet", ["ITEMID", "CHARTTIME", "ROW_ID"], files)
    stored = spark.read.parquet(f"{path}/parquet")
    write_csv(stored, f"{path}/csv", keep_empty=True)
    return stored


CLEAN_CHARTEVENTS_SQL = """
SELECT DISTINCT * FROM chartevents
WHERE SUBJECT_ID IS NOT NULL AND HADM_ID IS NOT NULL AND ICUSTAY_ID IS NOT NULL AND ITEMID IS NOT NULL
  AND CHARTTIME IS NOT NULL AND (VALUE IS NOT NULL OR (VALUENUM IS NOT NULL AND NOT isnan(VALUENUM)))
"""


def icu_midnight_census(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied ICU beds per first care unit at every midnight (UTC).

    A stay fills a bed at each midnight from its INTIME up to, not at, its
    OUTTIME.
    """
    day = 86_400_000_000
    first = F.ceil(F.unix_micros("INTIME") / F.lit(day)).cast("int")
    last = (F.ceil(F.unix_micros("OUTTIME") / F.lit(day)) - 1).cast("int")
    nights = clean_icustays(spark, folder).select("FIRST_CAREUNIT", first.alias("first"), last.alias("last")).filter("first <= last")
    return (nights.select("FIRST_CAREUNIT", F.explode(F.sequence("first", "last")).alias("day"))
            .groupBy(F.date_from_unix_date("day").alias("census_date"), "FIRST_CAREUNIT")
            .agg(F.count("*").alias("occupied_beds")))


ICU_MIDNIGHT_CENSUS_SQL = """
WITH s AS (
  SELECT FIRST_CAREUNIT, CAST(ceil(epoch_us(INTIME) / 86400000000.0) AS BIGINT) AS a,
         CAST(ceil(epoch_us(OUTTIME) / 86400000000.0) AS BIGINT) - 1 AS b
  FROM (SELECT DISTINCT * FROM icustays)
  WHERE ICUSTAY_ID IS NOT NULL AND HADM_ID IS NOT NULL AND SUBJECT_ID IS NOT NULL AND INTIME IS NOT NULL AND OUTTIME IS NOT NULL)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS census_date, FIRST_CAREUNIT, count(*) AS occupied_beds
FROM (SELECT FIRST_CAREUNIT, unnest(range(a, b + 1)) AS d FROM s WHERE a <= b) GROUP BY ALL
"""


def icu_stay_outlasting_discharge(spark: SparkSession, folder: str) -> DataFrame:
    """ICU stays per last care unit that end after the hospital discharge.

    The discharge is the latest one recorded for the hospital stay. Stays
    without an end or a discharge are counted as unchecked.
    """
    discharge = raw(spark, folder, "admissions").groupBy("HADM_ID").agg(F.max("DISCHTIME").alias("discharge"))
    stays = raw(spark, folder, "icustays").select("HADM_ID", "LAST_CAREUNIT", "OUTTIME").join(discharge, "HADM_ID", "left")
    late = F.col("OUTTIME") > F.col("discharge")
    hours = (F.unix_micros("OUTTIME") - F.unix_micros("discharge")) / F.lit(3_600_000_000.0)
    return stays.groupBy("LAST_CAREUNIT").agg(
        F.count("*").alias("icu_stays"), F.count_if(late).alias("outlasting_stays"),
        F.count_if(F.col("OUTTIME").isNull() | F.col("discharge").isNull()).alias("unchecked_stays"),
        F.max(F.when(late, hours)).alias("longest_overrun_hours"))


ICU_STAY_OUTLASTING_DISCHARGE_SQL = """
SELECT LAST_CAREUNIT, count(*) AS icu_stays, count(*) FILTER (WHERE OUTTIME > d) AS outlasting_stays,
       count(*) FILTER (WHERE OUTTIME IS NULL OR d IS NULL) AS unchecked_stays,
       max((epoch_us(OUTTIME) - epoch_us(d)) / 3600000000.0) FILTER (WHERE OUTTIME > d) AS longest_overrun_hours
FROM icustays LEFT JOIN (SELECT HADM_ID, max(DISCHTIME) AS d FROM admissions GROUP BY HADM_ID) USING (HADM_ID)
GROUP BY LAST_CAREUNIT
"""


def alert_burden_by_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute windows with an alert per ICU stay and monitored item, stays ranked by their total.

    The ranking counts the stays of each total first, so only one short row per
    distinct total is ordered in one task.
    """
    chart = raw(spark, folder, "chartevents").filter(
        F.col("ICUSTAY_ID").isNotNull() & F.col("ITEMID").isin(list(vitals.MONITORED_ITEMS)))
    readings = vitals.enrich_vitals(vitals.chart_readings(chart), raw(spark, folder, "d_items"))
    alerts = vitals.abnormal_readings(vitals.classify_vitals(readings)).filter("charttime IS NOT NULL")
    windows = (alerts.select("icustay_id", "vital_sign", window_end("charttime", 300).alias("ends")).distinct()
               .groupBy("icustay_id", "vital_sign").agg(F.count("*").alias("alert_windows")))
    stays = windows.groupBy("icustay_id").agg(F.sum("alert_windows").alias("stay_alert_windows"))
    above = W.orderBy(F.desc("stay_alert_windows")).rowsBetween(W.unboundedPreceding, -1)
    ranks = stays.groupBy("stay_alert_windows").agg(F.count("*").alias("stays")).select(
        "stay_alert_windows", (F.coalesce(F.sum("stays").over(above), F.lit(0)) + 1).alias("load_rank"))
    return (windows.join(stays, "icustay_id").join(ranks, "stay_alert_windows")
            .select("icustay_id", "vital_sign", "alert_windows", "stay_alert_windows", "load_rank"))


ALERT_BURDEN_BY_STAY_SQL = """
WITH w AS (
  SELECT c.ICUSTAY_ID AS icustay_id, c.ITEMID AS vital_sign,
         count(DISTINCT floor(epoch_us(CHARTTIME) / 300000000.0)) AS alert_windows
  FROM (SELECT *, CAST(VALUENUM AS FLOAT) AS v FROM chartevents) c JOIN d_items d ON c.ITEMID = d.ITEMID
  WHERE c.ICUSTAY_ID IS NOT NULL AND CHARTTIME IS NOT NULL AND v IS NOT NULL AND NOT isnan(v)
    AND ((c.ITEMID IN (220045, 220277, 223762)) AND (ABBREVIATION = 'HR' AND (v < 60 OR v > 100)
      OR ABBREVIATION = 'SpO2' AND v < 90 OR ABBREVIATION = 'Temperature C' AND (v < 36 OR v > 38)))
  GROUP BY ALL),
t AS (SELECT icustay_id, sum(alert_windows)::BIGINT AS stay_alert_windows FROM w GROUP BY ALL)
SELECT icustay_id, vital_sign, alert_windows, stay_alert_windows, load_rank
FROM w JOIN (SELECT *, rank() OVER (ORDER BY stay_alert_windows DESC) AS load_rank FROM t) USING (icustay_id)
"""


FIRST_DAY_ITEMS = {"heart_rate": vitals.HEART_RATE, "spo2": vitals.SPO2, "temperature": vitals.TEMPERATURE_C}


def icu_first_day_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`first_day_vitals` of the ICU stays and bedside readings in ``folder``."""
    return first_day_vitals(raw(spark, folder, "icustays"), raw(spark, folder, "chartevents"))


def first_day_vitals(icustays: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Heart rate, SpO2 and temperature over the first 24 hours of every ICU stay, one row per stay.

    Each has its number of readings and their mean, lowest and highest value as
    charted; without readings the number is 0 and the others are null. Readings
    outside the first day are dropped before copies are removed, so only a
    small share of the chart table is shuffled.
    """
    stays = icustays.select("ROW_ID", "ICUSTAY_ID", "HADM_ID", "SUBJECT_ID", "INTIME")
    chart = chartevents.filter(
        F.col("ICUSTAY_ID").isNotNull() & F.col("ITEMID").isin(list(FIRST_DAY_ITEMS.values()))
        & F.col("VALUENUM").isNotNull() & ~F.isnan("VALUENUM")
    ).select(F.col("ROW_ID").alias("reading"), "ICUSTAY_ID", "ITEMID", "CHARTTIME", "VALUENUM")
    first_day = (chart.join(stays.select("ROW_ID", "ICUSTAY_ID", "INTIME"), "ICUSTAY_ID")
                 .filter("CHARTTIME >= INTIME AND CHARTTIME < INTIME + INTERVAL 24 HOURS")
                 .select("ROW_ID", "reading", "ITEMID", "VALUENUM").dropDuplicates())
    found = first_day.groupBy("ROW_ID").agg(*(
        how(F.when(F.col("ITEMID") == item, F.col("VALUENUM"))).alias(f"{name}_{what}")
        for name, item in FIRST_DAY_ITEMS.items()
        for what, how in (("count", F.count), ("mean", F.avg), ("min", F.min), ("max", F.max))))
    return stays.drop("INTIME").join(found, "ROW_ID", "left").fillna(0, [f"{name}_count" for name in FIRST_DAY_ITEMS])


ICU_FIRST_DAY_VITALS_SQL = """
WITH r AS (
  SELECT s.ROW_ID, ITEMID, VALUENUM AS v
  FROM icustays s JOIN (SELECT DISTINCT * FROM chartevents) c ON c.ICUSTAY_ID = s.ICUSTAY_ID
    AND CHARTTIME >= INTIME AND epoch_us(CHARTTIME) < epoch_us(INTIME) + 86400000000
  WHERE VALUENUM IS NOT NULL AND NOT isnan(VALUENUM))
SELECT s.ROW_ID, any_value(ICUSTAY_ID), any_value(HADM_ID), any_value(SUBJECT_ID),
       count(v) FILTER (WHERE ITEMID = 220045), avg(v) FILTER (WHERE ITEMID = 220045),
       min(v) FILTER (WHERE ITEMID = 220045), max(v) FILTER (WHERE ITEMID = 220045),
       count(v) FILTER (WHERE ITEMID = 220277), avg(v) FILTER (WHERE ITEMID = 220277),
       min(v) FILTER (WHERE ITEMID = 220277), max(v) FILTER (WHERE ITEMID = 220277),
       count(v) FILTER (WHERE ITEMID = 223762), avg(v) FILTER (WHERE ITEMID = 223762),
       min(v) FILTER (WHERE ITEMID = 223762), max(v) FILTER (WHERE ITEMID = 223762)
FROM icustays s LEFT JOIN r ON r.ROW_ID = s.ROW_ID GROUP BY s.ROW_ID
"""


def hourly_vitals(icustays: DataFrame, chartevents: DataFrame) -> DataFrame:
    """One row per hour of each cleaned ICU stay with the hour's mean heart rate, SpO2 and temperature.

    An hour without readings of an item takes the mean of the latest earlier hour
    of the stay that has some. Readings become hourly means before they meet the
    hours, so no stay's readings are gathered in one task.
    """
    hour = 3_600_000_000
    stays = icustays.filter("OUTTIME > INTIME").select("ROW_ID", "ICUSTAY_ID", "INTIME", "OUTTIME")
    length = F.unix_micros("OUTTIME") - F.unix_micros("INTIME")
    hours = stays.select("ROW_ID", "ICUSTAY_ID", "INTIME", F.explode(
        F.sequence(F.lit(0), F.ceil(length / F.lit(hour)).cast("int") - 1)).alias("hour"))
    readings = (chartevents.filter(F.col("ITEMID").isin(list(FIRST_DAY_ITEMS.values()))
                                   & F.col("VALUENUM").isNotNull() & ~F.isnan("VALUENUM"))
                .select(F.col("ROW_ID").alias("reading"), "ICUSTAY_ID", "ITEMID", "CHARTTIME", "VALUENUM")
                .join(stays, "ICUSTAY_ID").filter("CHARTTIME >= INTIME AND CHARTTIME < OUTTIME")
                .select("ROW_ID", "reading", "ITEMID", "VALUENUM", F.floor(
                    (F.unix_micros("CHARTTIME") - F.unix_micros("INTIME")) / F.lit(hour)).cast("int").alias("hour"))
                .dropDuplicates())
    means = readings.groupBy("ROW_ID", "hour").agg(
        *(F.avg(F.when(F.col("ITEMID") == item, F.col("VALUENUM"))).alias(name) for name, item in FIRST_DAY_ITEMS.items()),
        F.count("*").alias("readings"))
    so_far = W.partitionBy("ROW_ID").orderBy("hour").rowsBetween(W.unboundedPreceding, 0)
    return hours.join(means, ["ROW_ID", "hour"], "left").select(
        "ROW_ID", "ICUSTAY_ID", "hour",
        F.timestamp_micros(F.unix_micros("INTIME") + F.col("hour").cast("long") * hour).alias("hour_start"),
        *(F.last(name, ignorenulls=True).over(so_far).alias(name) for name in FIRST_DAY_ITEMS),
        F.coalesce("readings", F.lit(0)).alias("readings"))


def icu_hourly_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Vital signs of every hour of every ICU stay, gaps filled, as input for time-series models."""
    return hourly_vitals(clean_icustays(spark, folder), raw(spark, folder, "chartevents"))


ICU_HOURLY_VITALS_SQL = """
WITH s AS (
  SELECT DISTINCT ROW_ID, ICUSTAY_ID, INTIME, OUTTIME FROM icustays
  WHERE ICUSTAY_ID IS NOT NULL AND HADM_ID IS NOT NULL AND SUBJECT_ID IS NOT NULL AND OUTTIME > INTIME),
h AS (SELECT *, unnest(range(ceil((epoch_us(OUTTIME) - epoch_us(INTIME)) / 3600000000.0)::BIGINT)) AS hour FROM s),
r AS (
  SELECT s.ROW_ID, floor((epoch_us(CHARTTIME) - epoch_us(INTIME)) / 3600000000.0)::BIGINT AS hour, count(*) AS readings,
         avg(VALUENUM) FILTER (WHERE ITEMID = 220045) AS a, avg(VALUENUM) FILTER (WHERE ITEMID = 220277) AS b,
         avg(VALUENUM) FILTER (WHERE ITEMID = 223762) AS c
  FROM s JOIN (SELECT DISTINCT * FROM chartevents) e ON e.ICUSTAY_ID = s.ICUSTAY_ID AND CHARTTIME >= INTIME AND CHARTTIME < OUTTIME
  WHERE ITEMID IN (220045, 220277, 223762) AND VALUENUM IS NOT NULL AND NOT isnan(VALUENUM) GROUP BY ALL)
SELECT ROW_ID, ICUSTAY_ID, hour, INTIME + to_hours(hour), last_value(a IGNORE NULLS) OVER w, last_value(b IGNORE NULLS) OVER w,
       last_value(c IGNORE NULLS) OVER w, coalesce(readings, 0)
FROM h LEFT JOIN r USING (ROW_ID, hour)
WINDOW w AS (PARTITION BY ROW_ID ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
