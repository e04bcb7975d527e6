"""Scalar column expressions.

Everything here returns a ``Column`` built from Spark functions, so the
expressions run inside whole-stage code generation; nothing calls Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow import STEP_SECONDS

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch: ColumnOrName) -> Column:
    """Epoch seconds as a timestamp (null stays null)."""
    return F.timestamp_seconds(_col(epoch))


def bucket_floor(epoch: ColumnOrName, step: int = STEP_SECONDS) -> Column:
    """Timestamp of the step-aligned bucket holding epoch seconds ``epoch``.

    ``epoch - pmod(epoch, step)`` floors toward minus infinity, so readings
    before 1970 still land in the bucket that starts at or before them.
    """
    e = _col(epoch)
    return F.timestamp_seconds(e - F.pmod(e, F.lit(step)))


def whole_number(text: ColumnOrName) -> Column:
    """A JSON number or numeric string as a whole number, else null.

    Integral text converts directly; other numeric text (``"2.0"``) is
    rounded half away from zero.  Anything unparsable gives null.
    """
    t = _col(text)
    return F.coalesce(
        t.try_cast("bigint"),
        F.round(t.try_cast("double")).try_cast("bigint"),
    )


def payload_elements(payload: ColumnOrName) -> Column:
    """The payload, a JSON array meant to be ``[{"mechanical": m}, {"ebike": e}]``,
    as an array of its elements' JSON texts; null when it is not a JSON array.

    The parser stops at the array's end, so text after it would pass unseen;
    as the first of two elements, only a payload that is whole parses.
    """
    p = _col(payload)
    whole = F.size(F.from_json(F.concat(F.lit("["), p, F.lit(",0]")), "array<string>")) == 2
    return F.when(whole, F.from_json(p, "array<string>"))


# The feed's usual payload, ``[{"mechanical": m}, {"ebike": e}]``, with or
# without a space after each colon and comma and with plain JSON integers.
_JSON_INTEGER = r"-?(?:0|[1-9][0-9]*)"
FEED_PAYLOAD = (
    r'^\[\{"mechanical": ?' + _JSON_INTEGER + r'\}, ?\{"ebike": ?' + _JSON_INTEGER + r"\}\]\z"
)
FEED_KEYS = ("mechanical", "ebike")


def payload_count(payload: ColumnOrName, position: int, key: str) -> Column:
    """The count under ``key`` in element ``position`` (zero-based).

    Counts are read by position, as the feed defines them: a swapped, short
    or malformed payload yields null rather than a count from the wrong slot.
    Elements beyond the ones read are ignored.

    Payloads of the feed's usual shape are recognised by one anchored
    pattern and their counts cut out with plain string functions, several
    times faster than the JSON parser; every other payload goes through the
    parser.  Both give the same count for a payload of the usual shape.
    """
    p = _col(payload)
    element = F.get(payload_elements(p), position)
    parsed = whole_number(F.get_json_object(element, f"$.{key}"))
    if position < len(FEED_KEYS) and FEED_KEYS[position] == key:
        # In a payload of the usual shape the count is the text between the
        # last colon and the closing brace of element ``position``.
        upto_element = F.substring_index(p, "}", position + 1)
        text = F.trim(F.substring_index(upto_element, ":", -1))
        return F.when(p.rlike(FEED_PAYLOAD), whole_number(text)).otherwise(parsed)
    return parsed


def flag_value(flag: ColumnOrName) -> Column:
    """A service flag as a boolean.

    The feed has sent ``"1"``/``"0"`` and ``"true"``/``"false"``; case and
    surrounding white space are ignored, anything else is null.
    """
    v = F.lower(F.trim(_col(flag).cast("string")))
    return (
        F.when(v.isin("1", "true"), F.lit(True))
        .when(v.isin("0", "false"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def time_of_day(ts: ColumnOrName) -> Column:
    """UTC time of day as ``HH:mm:ss`` text, which sorts as time."""
    return F.date_format(_col(ts), "HH:mm:ss")


def hour_of_time(tod: ColumnOrName) -> Column:
    """Hour 0-23 of an ``HH:mm:ss`` time of day."""
    return F.substring(_col(tod), 1, 2).cast("bigint")


def anchor_time_of_day(as_of: str | None, tod: ColumnOrName) -> Column:
    """The timestamp of time of day ``tod`` on date ``as_of`` (``yyyy-MM-dd``),
    or on the run date (the session's current date) when ``as_of`` is None.
    Passing the date keeps reruns reproducible."""
    day = F.lit(as_of) if as_of is not None else F.date_format(F.current_date(), "yyyy-MM-dd")
    return F.to_timestamp(F.concat(day, F.lit(" "), _col(tod)), "yyyy-MM-dd HH:mm:ss")


def plain_decimal(x: ColumnOrName) -> Column:
    """The shortest decimal text that reads back to double ``x``, never in
    exponent form and with at least one digit after the point.

    Spark prints doubles in their shortest round-trip form, switching to
    exponent notation below 1e-3 and from 1e7; those rare values are
    re-rendered as plain decimals.
    """
    d = _col(x)
    s = d.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(d.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    return F.when(s.contains("E"), expanded).otherwise(s)


def location_label(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """``"lat,lon"`` for a map, null when either coordinate is null."""
    return F.concat(plain_decimal(lat), F.lit(","), plain_decimal(lon))


def snapshot_label(epoch: ColumnOrName) -> Column:
    """File label of a snapshot taken at epoch seconds ``epoch`` (UTC)."""
    return F.date_format(F.timestamp_seconds(_col(epoch)), "yyyy-MM-dd_HH-mm-ss")
