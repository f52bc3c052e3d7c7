"""Column expressions for journey keys, event types and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key parts of a journey per use case: telesales and print join two ids with '_', webinar has one.
JOURNEY_KEY_PARTS = {
    "telesales": ("company_id", "telesales_campaign_id"),
    "print": ("person_id", "campaign_id"),
    "webinar": ("primary_key",),
}


def journey_key(use_case: str = "use_case") -> Column:
    """The journey key as text; null when a key part is null or the use case is unknown.

    ``concat`` (not ``concat_ws``) is deliberate: a null part must give a null key that matches
    nothing, rather than a shortened key that could collide with a real one.
    """
    uc = F.col(use_case)
    expr = None
    for name, parts in JOURNEY_KEY_PARTS.items():
        if len(parts) == 1:
            value = F.col(parts[0]).cast("string")
        else:
            value = F.concat(F.col(parts[0]).cast("string"), F.lit("_"), F.col(parts[1]).cast("string"))
        expr = F.when(uc == name, value) if expr is None else expr.when(uc == name, value)
    return expr.otherwise(F.lit(None).cast("string"))


def key_part_missing(use_case: str = "use_case") -> Column:
    """True when a key part of the row's use case is null (false for unknown use cases)."""
    uc = F.col(use_case)
    expr = None
    for name, parts in JOURNEY_KEY_PARTS.items():
        missing = F.lit(False)
        for part in parts:
            missing = missing | F.col(part).isNull()
        expr = F.when(uc == name, missing) if expr is None else expr.when(uc == name, missing)
    return expr.otherwise(F.lit(False))


def normalise_type(col: str | Column = "event_type") -> Column:
    """Event type trimmed of spaces and lower-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes null, so aggregates skip it like any other missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
