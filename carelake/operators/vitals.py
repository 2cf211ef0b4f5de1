"""Vital-sign messages: decoding, item lookup, threshold alerts and alert windows.

The same functions run on a static table (backfill) and on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.messages import decode_messages
from carelake.operators.joins import enrich_vitals
from carelake.sources import schemas

# Monitored items: heart rate, SpO2 and temperature in Celsius.
HEART_RATE, SPO2, TEMPERATURE_C = 220045, 220277, 223762
MONITORED_ITEMS = (HEART_RATE, SPO2, TEMPERATURE_C)


@dataclass(frozen=True)
class VitalRule:
    """Alert when the value is strictly below ``low`` or above ``high``."""

    abbreviation: str
    low: float | None
    high: float | None
    word: str


# Alert limits per item abbreviation; bounds are strict.
VITAL_RULES = (
    VitalRule("HR", 60.0, 100.0, "Abnormal"),
    VitalRule("SpO2", 90.0, None, "Low"),
    VitalRule("Temperature C", 36.0, 38.0, "Abnormal"),
)


def decode_vital_messages(messages: DataFrame) -> DataFrame:
    """Typed vital-sign fields per message, with ``malformed`` marking unreadable ones."""
    return decode_messages(messages, schemas.VITAL_PAYLOAD, time_fields=("charttime",))


def monitored_vitals(vitals: DataFrame, item_ids: Sequence[int] = MONITORED_ITEMS,
                     item_col: str = "vital_sign") -> DataFrame:
    return vitals.filter(F.col(item_col).isin(list(item_ids)))


def alert_text(label: Column, word: str) -> Column:
    """``LABEL - word``; a null label leaves only the word."""
    return F.concat_ws(" - ", label, F.lit(word))


def alert_expr(value: Column, abbreviation: Column, label: Column,
               rules: Sequence[VitalRule] = VITAL_RULES, nan_alerts: bool = False) -> Column:
    """The alert text of a reading, or null. ``value`` is compared as a 32-bit float.

    Spark orders NaN above every number, so a NaN breaches an upper bound; it
    alerts only when ``nan_alerts`` is set.
    """
    v = value.cast("float")
    expr = None
    for rule in rules:
        breach = F.lit(False)
        if rule.low is not None:
            breach = breach | (v < F.lit(rule.low).cast("float"))
        if rule.high is not None:
            breach = breach | (v > F.lit(rule.high).cast("float"))
        if not nan_alerts:
            breach = breach & ~F.isnan(v)
        cond = (abbreviation == F.lit(rule.abbreviation)) & v.isNotNull() & breach
        expr = F.when(cond, alert_text(label, rule.word)) if expr is None else expr.when(
            cond, alert_text(label, rule.word))
    return expr


def classify_vitals(enriched: DataFrame, rules: Sequence[VitalRule] = VITAL_RULES,
                    nan_alerts: bool = False, value_col: str = "value") -> DataFrame:
    """Add ``alert`` (null when the reading is within limits)."""
    return enriched.withColumn(
        "alert", alert_expr(F.col(value_col), F.col("ABBREVIATION"), F.col("LABEL"), rules, nan_alerts))


def abnormal_readings(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("alert").isNotNull())


def enriched_vitals(decoded: DataFrame, items: DataFrame) -> DataFrame:
    """Well-formed readings of the monitored items with LABEL and ABBREVIATION."""
    kept = monitored_vitals(decoded.filter(~F.col("malformed")))
    return enrich_vitals(kept.drop("malformed"), items)


def alerts_summary(alerts: Column | str) -> Column:
    """An array of alert texts joined with comma-space, repeats kept."""
    a = F.col(alerts) if isinstance(alerts, str) else alerts
    return F.array_join(a, ", ")


def alert_windows(abnormal: DataFrame, time_col: str = "charttime", subject_col: str = "subject_id",
                  item_col: str = "vital_sign", size: str = "5 minutes") -> DataFrame:
    """Alerts per (window, patient, item): summary text and count.

    Every alert of one item carries the same text (the label comes from the
    item and the word from its rule), so the summary is that text repeated
    once per alerting reading. Counting instead of collecting keeps the
    aggregation partial on every partition, whatever the group size; the text
    joins the grouping keys (it does not split any group), so the aggregation
    stays hash-based.
    """
    grouped = abnormal.groupBy(
        F.window(F.col(time_col), size).alias("window"), F.col(subject_col), F.col(item_col),
        F.col("alert").alias("_alert"),
    ).agg(F.count(F.lit(1)).alias("alert_count"))
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col(subject_col).alias("subject_id"),
        F.col(item_col).alias("vital_sign"),
        alerts_summary(F.array_repeat(F.col("_alert"), F.col("alert_count").cast("int")))
        .alias("alerts_summary"),
        "alert_count",
    )


def window_sums(decoded: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Number, total, lowest and highest of the monitored readings per (window, patient, item).

    Takes decoded messages. Those without a chart time or a number are no
    readings. Rows of several calls add up to those of their union.
    """
    readings = monitored_vitals(decoded.filter("NOT malformed AND charttime IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)"))
    value = F.col("value").cast("float")
    return readings.groupBy(F.window("charttime", size).alias("window"), "subject_id", "vital_sign").agg(
        F.count("*").alias("readings"), F.sum(value.cast("double")).alias("total"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "subject_id", "vital_sign",
             "readings", "total", "min_value", "max_value")


def with_string_ids(windows: DataFrame) -> DataFrame:
    """Published form: ids as decimal text."""
    return windows.select(
        "window_start", "window_end",
        F.col("subject_id").cast("string").alias("subject_id"),
        F.col("vital_sign").cast("string").alias("vital_sign"),
        "alerts_summary",
    )


def chart_readings(chartevents: DataFrame) -> DataFrame:
    """Bedside chart rows as vital readings (value as 32-bit float)."""
    return chartevents.select(
        F.col("SUBJECT_ID").alias("subject_id"), F.col("ICUSTAY_ID").alias("icustay_id"),
        F.col("CHARTTIME").alias("charttime"), F.col("ITEMID").alias("vital_sign"),
        F.col("VALUENUM").cast("float").alias("value"), F.col("VALUEUOM").alias("unit"),
    )
