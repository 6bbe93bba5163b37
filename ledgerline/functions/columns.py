"""Scalar column helpers.

All of them compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written yyyy-MM-dd, optionally followed by a time of day
# such as "00:00:00.0". Group 1 is the date part.
ISO_DATE_WITH_OPTIONAL_TIME = (
    r"^(\d{4}-\d{2}-\d{2})(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time; NULL when malformed.

    Impossible dates such as 2014-02-30, other layouts such as 07/08/2014,
    empty strings and NULL all give NULL instead of failing the job.
    """
    c = _col(c)
    return F.when(
        c.rlike(ISO_DATE_WITH_OPTIONAL_TIME),
        F.try_to_date(F.regexp_extract(c, ISO_DATE_WITH_OPTIONAL_TIME, 1), "yyyy-MM-dd"),
    )


def iso_date(c: Column | str) -> Column:
    """Parse a plain ISO ``yyyy-MM-dd`` string; NULL when it does not parse."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def cents(c: Column | str) -> Column:
    """A money value rounded half up to 2 decimals, as decimal(18,2).

    Single-precision inputs carry binary error (183.96 reads as 183.9600067);
    the cast rounds that away so sums are exact.
    """
    return _col(c).cast("decimal(18,2)")


def float_cents(c: Column | str) -> Column:
    """Integer cents of a single-precision money value, rounded half up.

    A float times 100 is exact in double precision (a 24-bit mantissa times
    a 7-bit factor fits in 53 bits), so floor(|x| * 100 + 0.5) is the exact
    half-up rounding of the float's value and equals :func:`cents`. It stays
    in primitive arithmetic, so sums of it avoid per-row decimal objects.
    """
    x = _col(c).cast("double")
    return (F.signum(x) * F.floor(F.abs(x) * 100 + 0.5)).cast("bigint")


def from_cents(c: Column | str) -> Column:
    """Integer cents back to a decimal(18,2) amount (exact)."""
    return (_col(c).cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def div_half_up(num: Column, den: Column, scale: int, result_type: str,
                num_scale: int = 0) -> Column:
    """``num / den`` rounded half up (away from zero) to ``scale`` decimals.

    Computed in exact integer arithmetic: with N = num * 10^scale (an integer
    when ``num`` has at most ``scale`` decimals; it is scaled as a decimal, so
    an integral ``num`` cannot overflow a long) and D = den > 0, the rounded
    quotient is (2|N| + D) div (2D), signed like N. Decimal division followed
    by ``round`` rounds twice and can be off by one unit in the last place on
    very large denominators; this never is. NULL when ``den`` is 0 or NULL.
    ``num_scale`` says that ``num`` is already multiplied by 10^num_scale,
    as integer cents are (``num_scale=2``).
    The rounded quotient is held as decimal(28,0) so that scaling it back by
    10^-scale keeps every digit (a wider operand would make Spark cut the
    product's scale to 6).
    """
    shift = scale - num_scale
    n = (num.cast(f"decimal(38,{max(shift, 0)})")
         * F.lit(Decimal(10) ** shift)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(n) * 2 + d
    b = d * 2
    q = ((a - a % b) / b).cast("decimal(28,0)")
    signed = F.when(n < 0, -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(Decimal(1))
    return F.when(d > 0, (signed * unit).cast(result_type))


def month_start(year: int, month: int) -> tuple[str, str]:
    """ISO strings of the first day of a month and of the month after it."""
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01", f"{ny:04d}-{nm:02d}-01"


def month_name(month: Column | str) -> Column:
    """Full English month name ('January' ... 'December'); NULL outside 1-12."""
    m = _col(month)
    return F.when(
        m.between(1, 12),
        F.date_format(F.make_date(F.lit(2000), m.cast("int"), F.lit(1)), "MMMM"),
    )
