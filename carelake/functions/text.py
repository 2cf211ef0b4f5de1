"""Text expressions: label tidying and casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space as Python's str.strip() sees it: ASCII
# controls 0x09-0x0D and 0x1C-0x1F, space, and Unicode space separators.
_EDGE_SPACE = (
    r"^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    r"|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c: Column | str) -> Column:
    """Trim the space character at both ends and upper-case.

    Tabs and no-break spaces stay; null stays null. This is the grouping key
    of the streaming trend jobs.
    """
    return F.upper(F.trim(_col(c)))


def strip_all_space(c: Column | str) -> Column:
    """Remove every kind of leading and trailing white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def tidy_text(c: Column | str) -> Column:
    """Strip all leading/trailing white space, upper-case, and turn null into ``""``.

    Used for published admission messages and batch trend backfills.
    """
    return F.coalesce(F.upper(strip_all_space(c)), F.lit(""))


def indicator(cond: Column) -> Column:
    """1 when the condition holds, 0 when it is false or unknown."""
    return F.when(cond, 1).otherwise(0)


def coerce_columns(df, types: dict[str, str]):
    """Cast columns to the given types (ids and counts to integers, codes to
    text, values to float); a value that does not convert becomes null."""
    return df.withColumns({name: F.col(name).try_cast(dtype) for name, dtype in types.items()})


def as_long_or_null(c: Column | str) -> Column:
    """Integer value of a column that may hold an integer or the text of one."""
    return F.col(c).try_cast("long") if isinstance(c, str) else c.try_cast("long")
