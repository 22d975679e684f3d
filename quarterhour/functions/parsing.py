"""Parsing of raw extract text into typed instants and numbers.

Raw extracts carry times and values as text.  A time is accepted only as an
ISO-8601 instant with ``Z`` (any case) or a ``+hh:mm``/``-hh:mm`` offset and an
optional fraction of a second; a value only as a number with an optional decimal
point.  Everything else - comma decimals, ``NaN``, ``n/a``, local dates, junk -
becomes null instead of failing the job or being guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An ISO-8601 instant with a zone designator or an offset, optional fraction.
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
               r"([Zz]|[+-][0-9]{2}:[0-9]{2})$")
#: A plain decimal number whose separator, if any, is a point.
POINT_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
#: A whole number.
INTEGER_NUMERAL = r"^[+-]?[0-9]+$"
#: Texts a profiler reads as a missing number rather than as text.
MISSING_MARKERS = ("", "NaN", "n/a")

QUARTER_HOUR_MICROS = 15 * 60 * 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """UTC ``timestamp`` from ISO-8601 text with a zone, else null.

    Only the zone letter may be lower case in text that passes the pattern; it is
    upper-cased on those rare rows alone, because a general ``upper`` is Unicode
    aware and several times slower than the cast itself.
    """
    t = F.trim(_col(text))
    zulu = F.when(t.endswith("z"), F.translate(t, "z", "Z")).otherwise(t)
    return F.when(t.rlike(ISO_INSTANT), zulu.try_cast("timestamp"))


def parse_decimal(text) -> Column:
    """``double`` from trimmed point-decimal text, else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(POINT_DECIMAL), t.try_cast("double"))


def is_on_quarter_hour(ts) -> Column:
    """True when ``ts`` is a whole quarter hour in UTC; null for a null ``ts``."""
    return (F.unix_micros(_col(ts)) % QUARTER_HOUR_MICROS) == 0


def text_kind(text) -> Column:
    """Classify one raw text: 2 integer numeral, 1 missing or point decimal, 0 other.

    Spaces around a numeral do not matter, but a text of spaces alone is not a missing marker.
    """
    t = F.trim(_col(text))
    return (F.when(t.rlike(INTEGER_NUMERAL), F.lit(2))
            .when(_col(text).isNull() | _col(text).isin(*MISSING_MARKERS) | t.rlike(POINT_DECIMAL), F.lit(1))
            .otherwise(F.lit(0)))


def value_dtype(text) -> Column:
    """Aggregate: the column type a CSV reader would infer for a group of texts.

    ``int64`` when every text is an integer numeral, ``float64`` when every text is
    numeric or a missing marker, else ``object``.
    """
    return dtype_of_kinds(text_kind(text))


def dtype_of_kinds(kinds) -> Column:
    """Aggregate: :func:`value_dtype` of texts of which only the :func:`text_kind` is left."""
    kind = F.min(kinds)
    return (F.when(kind == 2, F.lit("int64"))
            .when(kind == 1, F.lit("float64"))
            .otherwise(F.lit("object")))
