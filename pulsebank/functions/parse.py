"""Column expressions that turn raw JSON text into typed values.

JSON leaves are first read as text (``from_json`` with string leaves keeps numbers as their
JSON text), so one parse serves all typed conversions and a badly typed field never poisons
the rest of the record.  Boolean fields are read as variants, which tell true from "true".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^\s*-?[0-9]+\s*$"
_DATED_TEXT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"


def text_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bool(c) -> Column:
    """Of a variant: JSON true/false only; anything else (0/1, text) is null."""
    c = F.to_json(text_col(c))
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def parse_flag(c) -> Column:
    """Of a variant, a loose flag: true, a nonzero number, or text of a nonzero integer."""
    c = F.to_json(text_col(c))
    whole = F.regexp_extract(c, r'^"\s*([+-]?[0-9]+)\s*"$', 1).rlike("[1-9]")
    return F.coalesce((c == "true") | whole | F.coalesce(c.try_cast("double") != 0, F.lit(False)), F.lit(False))


def parse_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    return text_col(c).try_cast(f"decimal({precision},{scale})")


def parse_int(c, kind: str = "int") -> Column:
    """Integer text (or a JSON number); out-of-range or fractional text is null."""
    return text_col(c).try_cast(kind)


def parse_double(c) -> Column:
    return text_col(c).try_cast("double")


def parse_epoch_day(c) -> Column:
    return F.date_from_unix_date(text_col(c).try_cast("int"))


def parse_time(c) -> Column:
    """ISO-8601 text (Z or numeric offset) or epoch milliseconds (number or quoted) to a
    UTC timestamp truncated to milliseconds.  Other text, also a time without a full date,
    gives null."""
    c = text_col(c)
    millis = F.when(c.rlike(_INT_TEXT), F.timestamp_millis(F.trim(c).try_cast("bigint")))
    iso = F.when(c.rlike(_DATED_TEXT), c.try_cast("timestamp"))
    return F.date_trunc("millisecond", F.coalesce(millis, iso))


def bad_time(c) -> Column:
    """True when a time field is present but cannot be parsed."""
    c = text_col(c)
    return c.isNotNull() & parse_time(c).isNull()


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a timestamp; a null time counts as 0."""
    return F.coalesce(F.unix_millis(text_col(ts)), F.lit(0).cast("bigint"))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(text_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def half_up(x) -> Column:
    """Round half up to an integer (floor(x + 0.5)), the rounding used in pattern codes."""
    return F.floor(text_col(x) + F.lit(0.5)).cast("bigint")
