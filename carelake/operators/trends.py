"""Admission trends: counts per tumbling window and tidied label, and the flagged feed.

Windows are epoch-aligned and half-open; ``time_window`` is the window start.
The batch backfill counts every stay; the replay applies the arrival-order
watermark of the streaming jobs, so closed windows are emitted once and late
messages are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.messages import decode_messages
from carelake.functions.text import normalize_label, tidy_text
from carelake.functions.dates import window_end
from carelake.operators.watermark import interval_seconds, late_flags, with_arrival_watermark
from carelake.sources import schemas

TREND_KEYS = ("ADMISSION_TYPE", "ADMISSION_LOCATION", "DIAGNOSIS")


def decode_admission_messages(messages: DataFrame, short: bool = False) -> DataFrame:
    """Typed admission fields per message; ``short`` reads only the four fields
    the one-minute variant uses."""
    payload = schemas.ADMISSION_PAYLOAD_SHORT if short else schemas.ADMISSION_PAYLOAD
    return decode_messages(messages, payload, time_fields=("ADMITTIME",))


def window_counts(df: DataFrame, key: Column, key_name: str, time_col: str = "ADMITTIME",
                  size: str = "10 minutes") -> DataFrame:
    """Rows per (window, key); ``time_window`` is the window start."""
    return df.groupBy(F.window(F.col(time_col), size).alias("w"), key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("total_admissions")
    ).select(F.col("w.start").alias("time_window"), key_name, "total_admissions")


def trend_backfill(adm: DataFrame, key: str, size: str = "10 minutes") -> DataFrame:
    """Batch trend over admissions: key stripped of all edge white space and
    upper-cased, null as ``""``; every stay with an ADMITTIME counts."""
    return window_counts(adm.filter(F.col("ADMITTIME").isNotNull()), tidy_text(key), key, "ADMITTIME", size)


def arrival_rows(messages: DataFrame, size: str = "10 minutes", time_col: str = "ADMITTIME",
                 short: bool = False) -> DataFrame:
    """Raw records decoded row by row: arrival key, ``malformed``, event time, trend keys and window end."""
    decoded = decode_admission_messages(messages, short=short)
    keys = [c for c in TREND_KEYS if c in decoded.columns]
    return decoded.select("timestamp", "partition", "offset", "malformed", time_col, *keys,
                          window_end(time_col, interval_seconds(size)).alias("window_end"))


def trends_with_late_data(messages: DataFrame, size: str = "10 minutes", delay: str = "10 minutes",
                          time_col: str = "ADMITTIME", short: bool = False) -> DataFrame:
    """Admission messages with a time, their window end, watermark and late/closed flags.

    ``messages`` are raw broker records; they are range-partitioned on the
    arrival key and decoded afterwards, once per message.
    """
    keep = ~F.col("malformed") & F.col(time_col).isNotNull()
    flagged = with_arrival_watermark(messages, time_col, delay, keep=keep,
                                     prepare=lambda ranged: arrival_rows(ranged, size, time_col, short))
    return late_flags(flagged).drop("malformed")


def emitted_counts(flagged: DataFrame, key: str, size: str = "10 minutes") -> DataFrame:
    """Closed windows from messages that were not late, keyed by the space-trimmed,
    upper-cased label (null stays its own key)."""
    kept = flagged.filter(~F.col("late") & F.col("closed"))
    return window_counts(kept, normalize_label(key), key, "ADMITTIME", size)


def trend_replay(messages: DataFrame, key: str, size: str = "10 minutes", delay: str = "10 minutes") -> DataFrame:
    """Replay of one trend stream over the raw admission records: :func:`emitted_counts`."""
    return emitted_counts(trends_with_late_data(messages, size, delay), key, size)


def trend_replay_raw_key(messages: DataFrame, key: str = "ADMISSION_TYPE", size: str = "1 minute",
                         delay: str = "1 minute") -> DataFrame:
    """Variant: group by the raw label as sent, normalize only after counting; reads
    only the four fields the variant uses."""
    flagged = trends_with_late_data(messages, size, delay, short=True)
    kept = flagged.filter(~F.col("late") & F.col("closed"))
    counted = window_counts(kept, F.col(key), "_raw", "ADMITTIME", size)
    return counted.select("time_window", normalize_label("_raw").alias(key), "total_admissions")


def late_accounting(messages: DataFrame, size: str = "10 minutes", delay: str = "10 minutes") -> DataFrame:
    """Decoded, late, still-open and emitted message counts (one row) over raw records."""
    flagged = trends_with_late_data(messages, size, delay)
    return flagged.agg(
        F.count(F.lit(1)).alias("decoded_messages"),
        F.count_if(F.col("late")).alias("late_messages"),
        F.count_if(~F.col("late") & ~F.col("closed")).alias("open_messages"),
        F.count_if(~F.col("late") & F.col("closed")).alias("emitted_messages"),
    )


def flagged_admissions(decoded: DataFrame) -> DataFrame:
    """Messages whose expire flag is set (in-hospital death), under the anomaly names."""
    return decoded.filter(~F.col("malformed") & (F.col("HOSPITAL_EXPIRE_FLAG") > 0)).select(
        F.col("HADM_ID").alias("id"),
        F.col("ADMITTIME").alias("admission_time"),
        F.col("HOSPITAL_EXPIRE_FLAG").alias("readmission"),
    )
