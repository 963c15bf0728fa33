"""Column helpers. All are JVM-side expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of wallet lines and addresses: Java's
# white space, Unicode separators, the ASCII information separators and NEL.
_WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
_STRIP = rf"^{_WS}+|{_WS}+$"

# One base unit is a millionth of a display unit.
_MICRO = Decimal("0.000001")

# A hash as text: optional leading backslash-x, then pairs of hex digits.
_HEX_BODY = r"\A([0-9a-fA-F]{2})+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs, CR and LF included
    (``trim`` only removes spaces)."""
    return F.regexp_replace(_c(col), _STRIP, "")


def hash_to_hex(col: Column | str) -> Column:
    """Binary hash as lower-case hex text."""
    return F.lower(F.hex(_c(col)))


def hex_hash_or_null(col: Column | str) -> Column:
    """Normalise a supplied hash line: drop one leading ``\\x``, require an
    even-length run of hex digits and nothing else, and lower-case it.
    Anything else gives null."""
    body = F.regexp_replace(_c(col), r"^\\x", "")
    return F.when(body.rlike(_HEX_BODY), F.lower(body))


def is_ascii_digits(col: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(_c(col).rlike(r"\A[0-9]+\z"), F.lit(False))


def ascii_digits_to_long(col: Column | str) -> Column:
    """The number for all-digit text that fits a signed 64-bit integer, else
    null. ``try_cast`` alone would also accept signs and spaces."""
    c = _c(col)
    return F.when(is_ascii_digits(c), c.try_cast("long"))


def scaled(col: Column | str, decimals: int = 6) -> Column:
    """Base units to display units, exactly, as ``decimal(30,6)``."""
    factor = _MICRO if decimals == 6 else Decimal(1).scaleb(-decimals)
    return (_c(col).cast("decimal(38,0)") * F.lit(factor)).cast("decimal(30,6)")


def zero_if_null(col: Column | str) -> Column:
    return F.coalesce(_c(col), F.lit(0))


def tx_date_text(col: Column | str) -> Column:
    """``yyyy-MM-dd`` of a zone-less timestamp, with no zone shift whatever
    the session time zone is."""
    return F.substring(_c(col).cast("timestamp_ntz").cast("string"), 1, 10)


def minute_text(col: Column | str) -> Column:
    """24-hour ``HH:mm`` of a zone-less timestamp, with no zone shift."""
    return F.substring(_c(col).cast("timestamp_ntz").cast("string"), 12, 5)


def month_text(col: Column | str) -> Column:
    """``yyyy-MM`` of a zone-less timestamp."""
    return F.substring(_c(col).cast("timestamp_ntz").cast("string"), 1, 7)


def day_of(col: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return _c(col).cast("timestamp_ntz").cast("date")


def ntz_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, taken
    from its date and clock fields. Casting to a zoned timestamp instead
    would depend on the session time zone, and on a daylight-saving day two
    different wall times would map to one instant."""
    c = _c(col).cast("timestamp_ntz")
    return (
        F.unix_date(c.cast("date")).cast("long") * 86_400_000_000
        + F.hour(c).cast("long") * 3_600_000_000
        + F.minute(c).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    )


def hour_start(col: Column | str) -> Column:
    """A zone-less timestamp truncated to the hour, with no zone shift."""
    c = _c(col).cast("timestamp_ntz")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
