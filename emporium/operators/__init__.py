"""Table-level cleaning operators: deduplication, coercion and normalisation."""

from emporium.operators.coerce import (
    coerce_numbers,
    coerce_timestamps,
    normalize_lower,
    normalize_upper,
)
from emporium.operators.dedup import drop_identical_rows, keep_first_per_key

__all__ = [
    "coerce_numbers",
    "coerce_timestamps",
    "drop_identical_rows",
    "keep_first_per_key",
    "normalize_lower",
    "normalize_upper",
]
