"""Column expressions used by the staging, star and query jobs.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``
so it stays inside whole-stage code generation.  The ``try_*`` forms are used
throughout, so results do not depend on the session's ANSI setting: text that
does not parse, NaN and overflow give NULL instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Day zero of SAS date numbers (days since this date).
SAS_EPOCH = "1960-01-01"

# One foot in metres.
FEET_TO_METRES = 0.3048


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: ColumnLike) -> Column:
    """Number or numeric text to int, truncating toward zero; NaN, overflow
    and unparseable text give NULL.  Text goes through double first, since a
    direct cast of ``'12.0'`` to int is NULL."""
    return _col(c).try_cast("double").try_cast("int")


def to_long(c: ColumnLike) -> Column:
    """As :func:`to_int`, to a 64-bit integer."""
    return _col(c).try_cast("double").try_cast("bigint")


def to_double(c: ColumnLike) -> Column:
    """Numeric text to double; unparseable text gives NULL."""
    return _col(c).try_cast("double")


def nullify_non_positive(c: ColumnLike) -> Column:
    """Keep a value only when it is above zero; zero, negatives and NULL give NULL."""
    c = _col(c)
    return F.when(c > 0, c)


def parse_compact_date(c: ColumnLike, pattern: str = "yyyyMMdd") -> Column:
    """Text of exactly eight digits forming a valid date in ``pattern``, else NULL.

    Leading spaces, short text and impossible days such as ``20160431`` give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, pattern))


def sas_day(c: ColumnLike) -> Column:
    """SAS day number (days since 1960-01-01, fraction truncated) to a date."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), to_int(c))


def concat_as_text(*parts: ColumnLike) -> Column:
    """Parts as text joined without a separator; any NULL part gives NULL."""
    return F.concat(*[_col(p).cast("string") for p in parts])


def surrogate_key(*parts: ColumnLike) -> Column:
    """Lowercase hex SHA-256 of the parts joined without a separator.

    NULL when any part is NULL.  Without a separator, ``('aa', '123')`` and
    ``('aa1', '23')`` share a key; :func:`null_safe_key` avoids both issues.
    """
    return F.sha2(concat_as_text(*parts), 256)


def null_safe_key(*parts: ColumnLike) -> Column:
    """Lowercase hex SHA-256 of a compact JSON array of the parts as strings.

    NULL parts become JSON ``null``, so the key is never NULL, and the array
    structure keeps different part lists apart, e.g. ``["1980","f",null]``.
    """
    return F.sha2(F.to_json(F.array(*[_col(p).cast("string") for p in parts])), 256)


def rounded_ratio(numerator: ColumnLike, divisor: ColumnLike, scale: int = 2) -> Column:
    """numerator / divisor of two numeric texts, rounded half-up on the
    shortest decimal form; NULL when either is NULL or unparseable or the
    divisor is zero."""
    return F.round(F.try_divide(to_double(numerator), to_double(divisor)), scale)


def feet_to_metres(c: ColumnLike) -> Column:
    """Feet (number or text) to whole metres, truncated toward zero."""
    return (to_double(c) * F.lit(FEET_TO_METRES)).try_cast("int")


def region_to_state(c: ColumnLike) -> Column:
    """Second ``-`` token of an ISO region, lower-cased.

    NULL when the region is NULL or has no dash; ``'US-'`` gives ``''``.
    """
    return F.lower(F.get(F.split(_col(c), "-"), 1))


def split_coordinates(c: ColumnLike, on_error: str = "raise", order: str = "lat_lon") -> Column:
    """``'lat, lon[, ...]'`` to ``struct<latitude float, longitude float>``.

    The first token is the latitude and the second the longitude (swapped
    when ``order`` is ``'lon_lat'``), each trimmed; further tokens are
    ignored.  NULL or fewer than two tokens give a NULL struct.  A token that
    is not a number fails the query when ``on_error`` is ``'raise'`` and gives
    NULL fields when it is ``'null'``.
    """
    if order not in ("lat_lon", "lon_lat"):
        raise ValueError(f"order must be 'lat_lon' or 'lon_lat', not {order!r}")
    parts = F.split(_col(c), ",")
    first, second = (0, 1) if order == "lat_lon" else (1, 0)
    lat_text = F.trim(F.get(parts, first))
    lon_text = F.trim(F.get(parts, second))
    lat = lat_text.try_cast("float")
    lon = lon_text.try_cast("float")
    if on_error == "raise":
        bad = lat.isNull() | lon.isNull()
        lat = F.when(bad, F.raise_error(F.concat(F.lit("coordinates are not numeric: "), _col(c)))).otherwise(lat).cast("float")
        lon = F.when(bad, F.lit(None)).otherwise(lon).cast("float")
    elif on_error != "null":
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    return F.when(F.size(parts) >= 2, F.struct(lat.alias("latitude"), lon.alias("longitude")))


def decode_small_code(c: ColumnLike, mapping: dict[int, str], null_label: str | None,
                      on_unknown: str = "raise", what: str = "code") -> Column:
    """Decode a numeric code through a short fixed mapping.

    NULL input gives ``null_label``.  A code outside the mapping fails the
    query (``on_unknown='raise'``), gives NULL (``'null'``) or gives the text
    of ``on_unknown`` itself.
    """
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(null_label))
    for code, label in mapping.items():
        expr = expr.when(c == F.lit(code), F.lit(label))
    if on_unknown == "raise":
        return expr.otherwise(F.raise_error(F.concat(F.lit(f"undecodable {what}: "), c.cast("string")))).cast("string")
    if on_unknown == "null":
        return expr.cast("string")
    return expr.otherwise(F.lit(on_unknown))


# Travel modes of the arrival records: code and label.  Code 9 means not reported.
TRAVEL_MODES = {1: "air", 2: "sea", 3: "land", 9: "not reported"}

# Visa categories of the arrival records, giving the main reason for travel.
VISA_REASONS = {1: "business", 2: "pleasure", 3: "student"}


def decode_travel_mode(c: ColumnLike, on_unknown: str = "raise") -> Column:
    """1 air, 2 sea, 3 land, 9 or NULL 'not reported'; other codes per ``on_unknown``."""
    return decode_small_code(c, TRAVEL_MODES, "not reported", on_unknown, "travel mode")


def decode_visa_reason(c: ColumnLike, on_unknown: str = "raise") -> Column:
    """1 business, 2 pleasure, 3 student, NULL 'none'; other codes per ``on_unknown``."""
    return decode_small_code(c, VISA_REASONS, "none", on_unknown, "visa category")


def excluded_country_label(label: ColumnLike) -> Column:
    """True when a trimmed country label marks an invalid, collapsed or missing code."""
    t = F.trim(_col(label))
    return t.startswith("INVALID:") | t.startswith("Collapsed") | t.startswith("No Country Code")
