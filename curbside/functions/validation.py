"""Column expressions that type raw request text, and the checks behind them.

Every check is a JVM-side expression (regular expressions plus ``try_cast``),
so typing stays inside whole-stage code generation and never aborts a batch:
a value that fails its check types to NULL and the row is routed to
quarantine with the first failing check as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss with an optional fraction of a second (no zone).
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"
# Plain decimal text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
DIGITS_TEXT = r"^[0-9]+\z"

# Reasons, in the order checks are applied; the first failing one is reported.
REASONS = [
    "missing_id",
    "bad_id",
    "bad_requested_datetime",
    "bad_updated_datetime",
    "bad_lat",
    "bad_long",
]


def typed_id(c: Column) -> Column:
    """Request id text, surrounding spaces removed, as bigint; NULL unless all ASCII digits."""
    t = F.trim(c)
    return F.when(t.rlike(DIGITS_TEXT), t.try_cast("bigint"))


def typed_timestamp(c: Column) -> Column:
    """Wall-clock timestamp text as timestamp_ntz; NULL when absent or malformed."""
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def _is_nan_text(c: Column) -> Column:
    return F.lower(F.trim(c)).isin("nan", "+nan", "-nan")


def typed_coordinate(c: Column) -> Column:
    """Decimal text as double; NaN text and NULL give NULL."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def id_check(c: Column) -> Column:
    """NULL when the id is fine, otherwise its reason."""
    return F.when(c.isNull(), F.lit("missing_id")).when(typed_id(c).isNull(), F.lit("bad_id"))


def timestamp_ok(c: Column) -> Column:
    return c.isNull() | typed_timestamp(c).isNotNull()


def coordinate_ok(c: Column) -> Column:
    return c.isNull() | _is_nan_text(c) | typed_coordinate(c).isNotNull()


def first_failure(
    request_id: Column,
    requested: Column,
    updated: Column,
    lat: Column,
    long: Column,
) -> Column:
    """The first failing check of a raw record, or NULL when every check passes."""
    return (
        F.when(request_id.isNull(), F.lit("missing_id"))
        .when(typed_id(request_id).isNull(), F.lit("bad_id"))
        .when(~timestamp_ok(requested), F.lit("bad_requested_datetime"))
        .when(~timestamp_ok(updated), F.lit("bad_updated_datetime"))
        .when(~coordinate_ok(lat), F.lit("bad_lat"))
        .when(~coordinate_ok(long), F.lit("bad_long"))
    )
