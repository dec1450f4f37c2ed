"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation and never calls back into
Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unsigned decimal integer, anchored at both ends of the text.
UNSIGNED_INT = r"\A[0-9]+\z"
# Signed integer.
SIGNED_INT = r"\A[+-]?[0-9]+\z"
# A plain decimal number as Python's float() reads it (no 'inf'/'nan').
DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: str | Column, digits: int) -> Column:
    """Round half-to-even at ``digits`` decimals the way NumPy does:
    ``rint(x * 10**d) / 10**d``. NULL stays NULL."""
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def strip_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space (Spark's trim only removes spaces)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def ws_tokens(c: str | Column) -> Column:
    """Split text on runs of white space, dropping empty tokens."""
    return F.filter(F.split(col(c), r"\s+"), lambda t: t != F.lit(""))


def is_unsigned_int(c: str | Column) -> Column:
    return F.coalesce(col(c).rlike(UNSIGNED_INT), F.lit(False))


def to_number(c: str | Column) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def node_names(node_list: str | Column) -> Column:
    """The nodes of a scheduler's node list as an array, without repeats.

    Brackets abbreviate numbered names, whose numbers keep their leading zeros:
    ``cn00[01,03-05],gn7`` names cn0001, cn0003, cn0004, cn0005 and gn7."""
    def span(part: Column) -> Column:
        low, high = (F.substring_index(part, "-", side) for side in (1, -1))
        numbers = F.sequence(low.try_cast("long"), high.try_cast("long"))
        padded = F.transform(numbers, lambda n: F.lpad(n.cast("string"), F.greatest(F.length(low), F.length(n.cast("string"))), "0"))
        return F.coalesce(padded, F.array(part))

    def names(entry: Column) -> Column:
        inside, tail = (F.regexp_extract(entry, r"\[([^\]]*)\](.*)", group) for group in (1, 2))
        numbered = F.transform(F.flatten(F.transform(F.split(inside, ","), span)),
                               lambda n: F.concat(F.substring_index(entry, "[", 1), n, tail))
        return F.when(inside != "", numbered).otherwise(F.array(entry))

    entries = F.regexp_extract_all(col(node_list), F.lit(r"[^,\[]+(?:\[[^\]]*\][^,]*)?"), F.lit(0))
    return F.array_distinct(F.flatten(F.transform(entries, lambda e: names(F.trim(e)))))


# ---------------------------------------------------------------- time

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def epoch_to_local(epoch: str | Column, tz: str) -> Column:
    """UTC epoch seconds to the wall clock of ``tz`` as TIMESTAMP_NTZ.

    Independent of the session time zone: the epoch is first placed on a
    UTC wall clock, then shifted with ``convert_timezone``."""
    utc = F.expr(_EPOCH_NTZ) + F.make_dt_interval(secs=col(epoch).cast("long"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def floor_minutes(ts: str | Column, minutes: int) -> Column:
    """Floor a wall-clock timestamp to ``minutes`` counted from midnight.

    Tumbling ``window`` buckets are aligned to 1970-01-01 00:00 of the same
    clock, so any width dividing a day floors from midnight. The result keeps
    the input's timestamp type (NTZ stays NTZ)."""
    return F.window(col(ts), f"{int(minutes)} minutes").start


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime``/``date`` or ISO text."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else str(value)
    if len(text) == 10:
        text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


# ---------------------------------------------------------------- units

def accounting_mem_gb(text: str | Column) -> Column:
    """Scheduler accounting memory text to GB.

    Suffix K, M, G or T; a bare number is KB. Anything else (``4000Mc``,
    ``1P``, empty) is 0."""
    t = strip_ws(col(text))
    unit = F.substring(t, -1, 1)
    has_unit = unit.isin("K", "M", "G", "T")
    number = F.when(has_unit, t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)
    factor = (F.when(unit == "K", 1.0 / 1048576).when(unit == "M", 1.0 / 1024)
              .when(unit == "G", 1.0).when(unit == "T", 1024.0)
              .otherwise(1.0 / 1048576))
    return F.coalesce(to_number(number) * factor, F.lit(0.0))


def resource_mem_gb(number: Column, unit: Column) -> Column:
    """Resource-list memory (number and optional suffix) to GB.

    Bare numbers are MB here; K, M, G, T and P are honoured."""
    factor = (F.when(unit == "K", 1.0 / 1048576).when(unit == "G", 1.0)
              .when(unit == "T", 1024.0).when(unit == "P", 1048576.0)
              .otherwise(1.0 / 1024))
    return to_number(number) * factor


def elapsed_seconds(text: str | Column) -> Column:
    """``[D-]H[:M[:S]]`` to whole seconds; malformed text gives 0."""
    t = strip_ws(col(text))
    rx = r"\A(?:([0-9]+)-)?([0-9]+)(?::([0-9]+))?(?::([0-9]+))?\z"
    days, hours, mins, secs = (
        F.coalesce(F.regexp_extract(t, rx, i).try_cast("long"), F.lit(0)) for i in (1, 2, 3, 4))
    total = days * 86400 + hours * 3600 + mins * 60 + secs
    return F.when(t.rlike(rx), total).otherwise(F.lit(0).cast("long"))


def cpu_time_seconds(text: str | Column) -> Column:
    """``[D-][[H:]M:]S[.f]`` to seconds, parts aligned from the right.

    So ``05:00`` is five minutes here. Malformed text gives 0.0."""
    t = strip_ws(col(text))
    n = r"([0-9]+(?:\.[0-9]*)?)"
    rx = rf"\A(?:([0-9]+)-)?(?:(?:{n}:)?{n}:)?{n}\z"
    days, hours, mins, secs = (
        F.coalesce(F.regexp_extract(t, rx, i).try_cast("double"), F.lit(0.0)) for i in (1, 2, 3, 4))
    total = days * 86400 + hours * 3600 + mins * 60 + secs
    return F.when(t.rlike(rx), total).otherwise(F.lit(0.0))


# ---------------------------------------------------------------- exact sums

# Load values carry 4 decimals, so their sums often land exactly on a
# rounding tie; summing binary doubles lets addition order (partitioning)
# decide such ties. Aggregating as decimals keeps every sum exact.
EXACT = "decimal(38,10)"


def exact(c: str | Column) -> Column:
    """A double as an exact decimal with 10 places (4-decimal values stay exact)."""
    return col(c).cast(EXACT)


def round_exact(c: str | Column, digits: int) -> Column:
    """Half-to-even rounding of a decimal, returned as double."""
    return F.bround(col(c), digits).cast("double")


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")
