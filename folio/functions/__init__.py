"""Column-level helpers shared by the operators (all JVM-side expressions)."""

from folio.functions.parse import (
    blank_to_null,
    is_finite,
    iso_date,
    ordered_sum,
    text_double,
    text_long,
    utc_date,
    utc_iso_seconds,
)
from folio.functions.ids import dense_ids
from folio.functions.joins import bounded_broadcast

__all__ = [
    "blank_to_null", "is_finite", "iso_date", "ordered_sum", "text_double", "text_long",
    "utc_date", "utc_iso_seconds", "dense_ids", "bounded_broadcast",
]
