"""DuckDB over the same Parquet tables, and row comparison helpers."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["admissions", "patients", "diagnoses_icd", "icustays", "chartevents", "d_items",
          "vitals_messages", "admission_messages", "published_messages"]


def connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows(rs) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in rs), key=repr)
