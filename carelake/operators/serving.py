"""Result-topic consumers: typed decoding, serving-table routes with rejects, gauges.

Messages are parsed once into Spark's variant type, which keeps each field's
JSON kind, so "an integer or the text of an integer" and "null or a time" can
be checked exactly and per field.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import parse_message_time
from carelake.functions.messages import message_text

MAX_TEXT = 255
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


@dataclass(frozen=True)
class Route:
    """Where one result topic is loaded, and how its fields map to columns."""

    topic: str
    table: str
    fields: tuple[tuple[str, str, str], ...]  # (message field, column, kind)


# kind: "time" (null or a time), "text" (null or text up to 255 characters),
# "count" (an integer or the text of an integer, bigint), "flag" (same, within int).
ROUTES: dict[str, Route] = {
    "admission-trends": Route("admission-trends", "admission_trends", (
        ("time_window", "time_window", "time"), ("ADMISSION_TYPE", "admission_type", "text"),
        ("total_admissions", "total_admissions", "count"))),
    "location-trends": Route("location-trends", "location_trends", (
        ("time_window", "time_window", "time"), ("ADMISSION_LOCATION", "admission_location", "text"),
        ("total_admissions", "total_admissions", "count"))),
    "diagnosis-trends": Route("diagnosis-trends", "diagnosis_trends", (
        ("time_window", "time_window", "time"), ("DIAGNOSIS", "diagnosis", "text"),
        ("total_admissions", "total_admissions", "count"))),
    "readmission-anomalies": Route("readmission-anomalies", "anomalies", (
        ("id", "id", "count"), ("admission_time", "admission_time", "time"),
        ("readmission", "readmission", "flag"))),
}

TREND_LABELS = {"admission-trends": "ADMISSION_TYPE", "location-trends": "ADMISSION_LOCATION",
                "diagnosis-trends": "DIAGNOSIS"}


def with_variant(messages: DataFrame) -> DataFrame:
    """Add ``_v``, the parsed value; null when it is not exactly one JSON value in valid UTF-8.

    As the only element of a list the value can have nothing after it. It passes
    through a one-row generator, so checks on its fields do not copy the parse.
    """
    text = F.col("value").cast("string")
    listed = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    parsed = messages.select("*", F.inline(F.array(F.struct(listed.alias("_list")))))
    one = F.when(F.variant_get("_list", "$[1]", "variant").isNull(), F.variant_get("_list", "$[0]", "variant"))
    return parsed.select(*messages.columns, F.inline(F.array(F.struct(one.alias("_v")))))


def is_object() -> Column:
    return F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))


def field(name: str) -> Column:
    return F.variant_get(F.col("_v"), f"$.{name}", "variant")


def _kind(name: str) -> Column:
    return F.schema_of_variant(field(name))


def present(name: str) -> Column:
    return field(name).isNotNull()


def is_json_null(name: str) -> Column:
    return F.coalesce(F.is_variant_null(field(name)), F.lit(False))


def as_text(name: str) -> Column:
    """The field as text: strings as they are, other scalars as their JSON text."""
    return F.try_variant_get(F.col("_v"), f"$.{name}", "string")


def as_time(name: str) -> Column:
    """The field as a time when it is text in a message time format, else null."""
    return F.when(_kind(name) == "STRING", parse_message_time(as_text(name)))


def as_integer(name: str) -> Column:
    """The field as a bigint when it is a JSON integer or the text of one, else null."""
    text = as_text(name)
    return (
        F.when(_kind(name).rlike(_INTEGER_TYPES), F.try_variant_get(F.col("_v"), f"$.{name}", "bigint"))
        .when((_kind(name) == "STRING") & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    )


def _valid(name: str, kind: str) -> Column:
    if kind == "time":
        return is_json_null(name) | as_time(name).isNotNull()
    if kind == "text":
        return is_json_null(name) | ((_kind(name) == "STRING") & (F.length(as_text(name)) <= MAX_TEXT))
    return _value(name, kind).isNotNull()


def _value(name: str, kind: str) -> Column:
    if kind == "time":
        return as_time(name)
    if kind == "text":
        return F.when(_kind(name) == "STRING", as_text(name))
    if kind == "flag":
        return as_integer(name).try_cast("int")
    return as_integer(name)


def route_check(route: Route) -> Column:
    """True when a message of the route's topic is accepted by its loader."""
    ok = is_object()
    for name, _, kind in route.fields:
        ok = ok & present(name) & _valid(name, kind)
    return F.coalesce(ok, F.lit(False))


def accepted_rows(messages: DataFrame, route: Route) -> DataFrame:
    """Typed rows of the route's topic that its loader accepts (repeated deliveries kept)."""
    parsed = with_variant(messages.filter(F.col("topic") == route.topic))
    return parsed.filter(route_check(route)).select(
        *[_value(name, kind).alias(col) for name, col, kind in route.fields])


def rejected_rows(messages: DataFrame, routes: Sequence[Route] = tuple(ROUTES.values())) -> DataFrame:
    """Routed messages that their loader refuses: topic, partition, offset, value text."""
    parsed = with_variant(messages.filter(F.col("topic").isin([r.topic for r in routes])))
    accepted = F.lit(False)
    for r in routes:
        accepted = F.when(F.col("topic") == r.topic, route_check(r)).otherwise(accepted)
    return parsed.filter(~accepted).select("topic", "partition", "offset",
                                           message_text("value").alias("value"))


def routed_rows(messages: DataFrame, routes: Sequence[Route] = tuple(ROUTES.values())) -> DataFrame:
    """Every routed message, parsed once: a struct of the row it gives under the name of
    its table, or its text as ``value`` when it is ``refused``."""
    parsed = with_variant(messages.filter(F.col("topic").isin([r.topic for r in routes])))
    rows = [F.when((F.col("topic") == r.topic) & route_check(r),
                   F.struct(*[_value(name, kind).alias(col) for name, col, kind in r.fields])).alias(r.table) for r in routes]
    typed = parsed.select("topic", "partition", "offset", message_text("value").alias("text"), *rows)
    refused = F.coalesce(*[F.when(F.col(r.table).isNotNull(), False) for r in routes], F.lit(True))
    return typed.select("topic", "partition", "offset", refused.alias("refused"),
                        F.when(refused, F.col("text")).alias("value"), *[r.table for r in routes])


# --- decoding every result topic -------------------------------------------

PUBLISHED_COLUMNS = ("topic", "partition", "offset", "malformed", "time_window", "label", "total_admissions",
                     "id", "admission_time", "readmission", "window_start", "window_end", "subject_id",
                     "vital_sign", "alerts_summary")


def decode_published(messages: DataFrame) -> DataFrame:
    """Every result message as typed rows; fields the topic lacks are null."""
    parsed = with_variant(messages)
    ok = is_object()
    label = F.coalesce(*[F.when(F.col("topic") == t, as_text(k)) for t, k in TREND_LABELS.items()])
    text = as_text

    cols = {
        "time_window": as_time("time_window"),
        "label": label,
        "total_admissions": as_integer("total_admissions"),
        "id": as_integer("id"),
        "admission_time": as_time("admission_time"),
        "readmission": as_integer("readmission").try_cast("int"),
        "window_start": as_time("window_start"),
        "window_end": as_time("window_end"),
        "subject_id": text("subject_id"),
        "vital_sign": text("vital_sign"),
        "alerts_summary": text("alerts_summary"),
    }
    return parsed.select(
        "topic", "partition", "offset", (~ok).alias("malformed"),
        *[F.when(ok, c).alias(name) for name, c in cols.items()])


# --- gauges: latest value per label tuple ------------------------------------

def arrival_key() -> Column:
    """Arrival order of a message: (timestamp, partition, offset)."""
    return F.struct("timestamp", "partition", "offset")


def latest_by(df: DataFrame, labels: Sequence[str], value: str) -> DataFrame:
    """Value of the last-arrived row per label tuple (a null label is a value).

    ``max_by`` aggregates partially on each partition, so a hot label tuple
    never gathers its rows in one task.
    """
    return df.groupBy(*labels).agg(F.max_by(F.col(value), arrival_key()).alias(value))


def latest_vitals(decoded_vitals: DataFrame) -> DataFrame:
    """Last value per (icustay_id, vital_sign, unit, charttime) over well-formed messages."""
    ok = decoded_vitals.filter(~F.col("malformed"))
    return latest_by(ok, ["icustay_id", "vital_sign", "unit", "charttime"], "value").select(
        "icustay_id", "vital_sign", "unit", "charttime", "value")


def select_series(gauge: DataFrame, **labels) -> DataFrame:
    """Rows of a gauge whose labels equal every given value (a null value matches nothing)."""
    cond = F.lit(True)
    for name, v in labels.items():
        if v is None:
            cond = F.lit(False)
        else:
            cond = cond & (F.col(name) == F.lit(v))
    return gauge.filter(cond)


def alert_series(published: DataFrame) -> DataFrame:
    """One row per distinct published alert tuple, value 1."""
    parsed = with_variant(published.filter(F.col("topic") == "abnormal-vital-sign")).filter(is_object())
    names = ["window_start", "window_end", "subject_id", "vital_sign", "alerts_summary"]
    return parsed.select(*[as_text(n).alias(n) for n in names]).distinct().withColumn("value", F.lit(1))


def latest_admission_counts(published: DataFrame) -> DataFrame:
    """Last total_admissions per (admission_type as sent, time_window)."""
    parsed = with_variant(published.filter(F.col("topic") == "admission-trends")).filter(is_object())
    rows = parsed.select(
        "timestamp", "partition", "offset",
        as_text("ADMISSION_TYPE").alias("admission_type"),
        as_time("time_window").alias("time_window"),
        as_integer("total_admissions").alias("total_admissions"),
    ).filter(F.col("time_window").isNotNull() & F.col("total_admissions").isNotNull())
    return latest_by(rows, ["admission_type", "time_window"], "total_admissions")


def latest_anomalies(published: DataFrame) -> DataFrame:
    """Last readmission flag per (hadm_id, admission time)."""
    parsed = with_variant(published.filter(F.col("topic") == "readmission-anomalies")).filter(is_object())
    rows = parsed.select(
        "timestamp", "partition", "offset",
        as_integer("id").alias("hadm_id"),
        as_time("admission_time").alias("time_window"),
        as_integer("readmission").try_cast("int").alias("readmission"),
    ).filter(F.col("hadm_id").isNotNull() & F.col("time_window").isNotNull()
             & F.col("readmission").isNotNull())
    return latest_by(rows, ["hadm_id", "time_window"], "readmission")
