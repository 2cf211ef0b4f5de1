"""Message payloads: JSON decoding with malformed-record detection, and encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.dates import parse_message_time

CORRUPT = "_corrupt"
MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
BROKER_COLUMNS = ("topic", "partition", "offset", "timestamp")


def message_text(value: Column | str = "value") -> Column:
    """The message bytes as UTF-8 text, invalid bytes replaced."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def decode_messages(
    df: DataFrame,
    payload: T.StructType,
    time_fields: Sequence[str] = (),
    keep: Sequence[str] = BROKER_COLUMNS,
    value: str = "value",
) -> DataFrame:
    """Decode a JSON payload into typed columns and flag malformed messages.

    Fields are matched by exact name. A message is malformed when its value is
    not exactly one JSON object in valid UTF-8, or a field holds the wrong kind
    (text where a number is due, an unreadable time in ``time_fields``); then
    every field is null. A number may be a bare NaN, but not a quoted one.
    A missing field or a JSON null is just null. Times accept
    ``yyyy-MM-dd HH:mm:ss`` and the ISO form with ``T`` and ``Z``, both UTC.
    """
    # As the only element of a list, the object can have nothing before or after it.
    schema = T.StructType([T.StructField("m", T.ArrayType(payload)), T.StructField(CORRUPT, T.StringType(), True)])
    text = F.col(value).cast("string")
    quoted = F.lit(False)
    for f in payload.fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            quoted = quoted | text.rlike(rf'"{f.name}"\s*:\s*"[+-]?(NaN|INF|Infinity)"')
    parsed = F.from_json(
        F.when(F.is_valid_utf8(text) & ~quoted, F.concat(F.lit('{"m":['), text, F.lit("]}"))), schema,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "true",
         "allowSingleQuotes": "false"},
    )
    # The parsed payload passes through a one-row generator: later filters on the
    # decoded fields then stay above it instead of being pushed down with the
    # JSON parse copied into them, so each message is parsed once.
    m = F.col("_p")
    one = F.when(m[CORRUPT].isNull() & (F.size(m["m"]) == 1), F.get(m["m"], F.lit(0)))
    decoded = F.struct(one.alias("_m"), *[parse_message_time(one.getField(f)).alias(f"_t_{f}")
                                          for f in time_fields])
    staged = df.select(*keep, parsed.alias("_p")).select(*keep, F.inline(F.array(decoded)))
    times = {f: F.col(f"_t_{f}") for f in time_fields}
    bad_time = F.lit(False)
    for f, t in times.items():
        bad_time = bad_time | (F.col(f"_m.{f}").isNotNull() & t.isNull())
    malformed = F.col("_m").isNull() | bad_time
    fields = []
    for f in payload.fields:
        c = times.get(f.name, F.col(f"_m.{f.name}"))
        fields.append(F.when(~F.col("malformed"), c).alias(f.name))
    return staged.withColumn("malformed", malformed).select(*keep, "malformed", *fields)


def flatten_payload(df: DataFrame, col: str = "data") -> DataFrame:
    """Expand a struct column into top-level columns (other columns kept)."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, f"{col}.*")


def encode_messages(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    timestamp_format: str | None = MESSAGE_TIME_FORMAT,
    keep_nulls: bool = True,
) -> DataFrame:
    """One JSON object per row in column ``value`` (UTF-8 bytes), no key.

    Times are written in UTC with ``timestamp_format``; null fields are
    written as ``null`` when ``keep_nulls``, and so are NaN and infinite numbers,
    which JSON lacks. With ``timestamp_format=None`` and
    ``keep_nulls=False`` the output follows Spark's JSON defaults.
    """
    cols = list(cols or df.columns)
    df = df.withColumns({c: F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.col(c))
                         for c, kind in df.select(*cols).dtypes if kind in ("float", "double")})
    options = {"timeZone": "UTC", "ignoreNullFields": "false" if keep_nulls else "true"}
    if timestamp_format:
        options["timestampFormat"] = timestamp_format
    return df.select(F.to_json(F.struct(*cols), options).cast("binary").alias("value"))
