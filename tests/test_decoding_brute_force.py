"""Message decoding against a plain-Python reading of every message."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest

from carelake.plans import serving as serving_jobs

PLAIN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$")


def parse_time(text):
    if not isinstance(text, str):
        return "bad"
    if PLAIN.match(text):
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if ISO.match(text):
        head, _, frac = text[:-1].partition(".")
        base = dt.datetime.strptime(head, "%Y-%m-%dT%H:%M:%S")
        return base.replace(microsecond=int((frac + "000000")[:6])) if frac else base
    return "bad"


def decode_vital(raw: bytes):
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name in ("subject_id", "icustay_id", "vital_sign"):
        v = obj.get(name)
        if v is not None and (not isinstance(v, int) or isinstance(v, bool)):
            return None
        out[name] = v
    v = obj.get("value")
    if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
        return None
    out["value"] = v
    t = obj.get("charttime")
    if t is not None:
        t = parse_time(t)
        if t == "bad":
            return None
    out["charttime"] = t
    unit = obj.get("unit")
    out["unit"] = unit if unit is None or isinstance(unit, str) else json.dumps(unit)
    return out


def integer_or_text(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        return int(v)
    return None


def accepted(topic, raw: bytes):
    """Brute-force acceptance of a routed message by its serving loader."""
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return False
    if not isinstance(obj, dict):
        return False
    if topic == "readmission-anomalies":
        if not all(k in obj for k in ("id", "admission_time", "readmission")):
            return False
        t = obj["admission_time"]
        return (integer_or_text(obj["id"]) is not None and integer_or_text(obj["readmission"]) is not None
                and (t is None or parse_time(t) != "bad"))
    label = {"admission-trends": "ADMISSION_TYPE", "location-trends": "ADMISSION_LOCATION",
             "diagnosis-trends": "DIAGNOSIS"}[topic]
    if not all(k in obj for k in ("time_window", label, "total_admissions")):
        return False
    t, text = obj["time_window"], obj[label]
    return ((t is None or parse_time(t) != "bad")
            and (text is None or (isinstance(text, str) and len(text) <= 255))
            and integer_or_text(obj["total_admissions"]) is not None)


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
def test_rejects_match_python(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    msgs = spark.read.parquet(f"{folder}/published_messages.parquet").filter("topic <> 'abnormal-vital-sign'")
    want = {(r.topic, r.partition, r.offset) for r in msgs.collect() if not accepted(r.topic, bytes(r.value))}
    got = {(r.topic, r.partition, r.offset) for r in serving_jobs.serving_rejects(spark, folder).collect()}
    assert got == want


RULES = {"HR": (60.0, 100.0, "Abnormal"), "SpO2": (90.0, None, "Low"), "Temperature C": (36.0, 38.0, "Abnormal")}


def f32(x):
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


def python_alerts(messages, items):
    groups = {}
    for raw in messages:
        m = decode_vital(raw)
        if m is None or m["vital_sign"] not in (220045, 220277, 223762) or m["charttime"] is None:
            continue
        v = m["value"]
        label, abbr = items.get(m["vital_sign"], (None, None))
        if v is None or abbr not in RULES or (isinstance(v, float) and math.isnan(v)):
            continue
        low, high, word = RULES[abbr]
        v = f32(float(v))
        if not ((low is not None and v < low) or (high is not None and v > high)):
            continue
        t = m["charttime"]
        start = t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0)
        key = (start, str(m["subject_id"]) if m["subject_id"] is not None else None, str(m["vital_sign"]))
        text = f"{label} - {word}" if label is not None else word
        groups.setdefault(key, []).append(text)
    return {k: ", ".join(v) for k, v in groups.items()}
