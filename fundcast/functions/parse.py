"""Parsing of raw detail-response fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time as the detail responses send it, with an optional trailing Z.
ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z?\z"


def wall_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of the wall-clock time an ISO string states; NULL if it is not one."""
    part = [F.regexp_extract(text, ISO_DATETIME, i).try_cast("int") for i in range(1, 7)]
    return F.when(text.rlike(ISO_DATETIME),
                  F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4],
                                           part[5].cast("decimal(16,6)")))


def is_bad_timestamp(text: Column) -> Column:
    """True when a date string is present but is not a valid ISO date-time."""
    return text.isNotNull() & wall_time(text).isNull()


def whole_amount(amount: Column) -> Column:
    """Round to a whole number, halves away from zero."""
    return F.round(amount, 0).cast("bigint")


def point_coordinates(geo_type: Column, pairs: Column) -> tuple[Column, Column]:
    """(latitude, longitude) when the geo type is 'point' and ``pairs`` holds exactly
    two numbers separated by one space; otherwise both NULL."""
    parts = F.split(pairs, " ", -1)
    lat = F.get(parts, 0).try_cast("double")
    lon = F.get(parts, 1).try_cast("double")
    ok = (geo_type == "point") & (F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)


def payments_text(payments: Column) -> Column:
    """Payments JSON text, NULL when missing or an empty array."""
    return F.when(payments.isNotNull() & (F.coalesce(F.json_array_length(payments), F.lit(-1)) != 0),
                  payments)
