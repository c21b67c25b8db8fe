"""Cleaning rules for money, timestamps, integers and seller ids, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions import json as J

ColumnOrName = Column | str

MONEY = "decimal(18,2)"

# Numeric text accepted as money: sign, digits with an optional fraction, optional
# exponent, blanks around.
_NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# The same without an exponent: sign and whole digits are its groups.
_PLAIN_NUMBER = r"^([+-]?)(?=\.?\d)(\d*)(?:\.\d*)?\z"

# Extended ISO 8601: date, optional time ('T' or space, HH:MM, :SS, up to six
# fraction digits) and an optional zone ('Z' or ±HH:MM) after the time.
_ISO_TS = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)

# Integer text for epochs: optional sign, ASCII digits, blanks around.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Seconds from 1970 to the first and last year that dates are written with four digits.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_from_text(s: ColumnOrName) -> Column:
    """Numeric text (sign, digits, optional fraction and exponent, blanks around)
    as decimal(18,2) rounded half-up; other text NULL."""
    s = _col(s)
    trimmed = F.regexp_replace(s, r"^\s+|\s+$", "")
    return F.when(s.rlike(_NUMERIC_TEXT), trimmed.try_cast(MONEY))


def money(v: ColumnOrName, k: ColumnOrName | None = None) -> Column:
    """A JSON number or numeric text as decimal(18,2), half-up; anything else NULL
    (booleans, other text, NaN, objects, overflow beyond 16 integer digits).

    ``k`` is the value's JSON kind when already computed as a column."""
    v = _col(v)
    k = J.kind(v) if k is None else _col(k)
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(k == "number", s.try_cast(MONEY))
        .when(k == "string", money_from_text(s))
        .otherwise(F.lit(None).cast(MONEY))
    )


def utc_from_text(s: ColumnOrName) -> Column:
    """ISO 8601 text to a UTC ``timestamp_ntz``; no zone means UTC; loose or invalid
    text (``2026-01``, ``2026-2-1``, ``15/01/2026``, '') gives NULL."""
    s = _col(s)
    date = F.regexp_extract(s, _ISO_TS, 1)
    hm = F.regexp_extract(s, _ISO_TS, 2)
    sec = F.regexp_extract(s, _ISO_TS, 3)
    zone = F.regexp_extract(s, _ISO_TS, 4)
    canonical = F.concat(
        date,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    instant = canonical.try_cast("timestamp")
    return F.when(
        s.rlike(_ISO_TS),
        F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ)),
    )


def timestamp(v: ColumnOrName) -> Column:
    """A JSON string holding an ISO 8601 time, as UTC ``timestamp_ntz``; else NULL."""
    v = _col(v)
    s = F.when(J.is_string(v), F.try_variant_get(v, "$", "string"))
    return utc_from_text(s)


def strict_integer(v: ColumnOrName) -> Column:
    return J.integer(v)


def defaulted_integer(v: ColumnOrName, default: int = 0) -> Column:
    return F.coalesce(J.integer(v), F.lit(default).cast("bigint"))


def lenient_integer(v: ColumnOrName, default: int = 0) -> Column:
    """Booleans, null and blank text give the default; numbers truncate toward zero;
    other text is trimmed, read as a decimal number and truncated; unreadable gives
    the default."""
    v = _col(v)
    k = J.kind(v)
    s = F.try_variant_get(v, "$", "string")
    number_text = F.regexp_replace(s, r"^\s+|\s+$", "")
    # Text without an exponent is cut at its decimal point; a cast to a shorter scale would round it.
    whole = F.concat(F.regexp_extract(number_text, _PLAIN_NUMBER, 1), F.lit("0"), F.regexp_extract(number_text, _PLAIN_NUMBER, 2))
    from_text = F.when(number_text.rlike(_PLAIN_NUMBER), whole.try_cast("bigint")).when(
        number_text.rlike(_NUMERIC_TEXT), number_text.try_cast("decimal(38,18)").try_cast("bigint"))
    value = (
        F.when(k == "number", J.integer(v))
        .when(k == "string", from_text)
    )
    return F.coalesce(value, F.lit(default).cast("bigint"))


def seller_digits(ref: ColumnOrName) -> Column:
    """The ref with every character other than ASCII 0-9 removed."""
    return F.regexp_replace(_col(ref), "[^0-9]", "")


def seller_id(ref: ColumnOrName) -> Column:
    """Seller id from a reference text: its digits as bigint; NULL when there are no
    digits, the value is 0 or it exceeds the bigint range."""
    digits = seller_digits(ref)
    value = F.when(digits != "", digits.try_cast("bigint"))
    return F.when(value != 0, value)


def api_bound(ts: ColumnOrName) -> Column:
    """UTC ``timestamp_ntz`` as 'yyyy-MM-ddTHH:mm:ss.000-00:00', seconds truncated.

    Rendered from the value's own text, so the session time zone never shifts it."""
    t = _col(ts).cast("string")
    return F.concat(F.regexp_replace(F.substring(t, 1, 19), " ", "T"), F.lit(".000-00:00"))


def file_stamp(ts: ColumnOrName) -> Column:
    """UTC ``timestamp_ntz`` as 'yyyyMMddTHHmmssZ', independent of the session zone."""
    t = F.substring(_col(ts).cast("string"), 1, 19)
    return F.concat(F.regexp_replace(F.regexp_replace(t, "[-:]", ""), " ", "T"), F.lit("Z"))


def epoch_seconds_text(s: ColumnOrName) -> Column:
    """Text holding an integer count of seconds after 1970-01-01 UTC, as
    ``timestamp_ntz``; NULL for other text ('1768205926.0', '', 'soon') and for
    times outside the years 1 to 9999."""
    s = _col(s)
    secs = F.when(s.rlike(_INTEGER_TEXT), F.regexp_replace(s, r"\s", "").try_cast("bigint"))
    return F.timestamp_add("SECOND", F.when(secs.between(_FIRST_SECOND, _LAST_SECOND), secs), F.expr(_EPOCH_NTZ))


def add_seconds(ts: ColumnOrName, seconds: ColumnOrName) -> Column:
    """``ts`` plus a number of seconds; NULL when that leaves the years 1 to 9999."""
    ts, seconds = _col(ts), _col(seconds)
    since_epoch = F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), ts)
    fits = seconds.between(F.lit(_FIRST_SECOND) - since_epoch, F.lit(_LAST_SECOND) - since_epoch)
    return F.timestamp_add("SECOND", F.when(fits, seconds), ts)
