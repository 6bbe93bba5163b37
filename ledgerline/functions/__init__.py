"""Column expressions shared by the analyses (all JVM-side built-ins)."""

from ledgerline.functions.columns import (
    ISO_DATE_WITH_OPTIONAL_TIME,
    cents,
    div_half_up,
    float_cents,
    from_cents,
    iso_date,
    lenient_iso_date,
    month_name,
    month_start,
)

__all__ = [
    "ISO_DATE_WITH_OPTIONAL_TIME",
    "cents",
    "div_half_up",
    "float_cents",
    "from_cents",
    "iso_date",
    "lenient_iso_date",
    "month_name",
    "month_start",
]
