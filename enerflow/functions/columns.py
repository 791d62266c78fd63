"""Column expressions: strict parsing, safe arithmetic and period handling.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so the
work stays inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,6)"
ENERGY_TYPE = "decimal(18,4)"
ANNUAL_TYPE = "decimal(38,4)"
GDP_TYPE = "decimal(20,4)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_decimal(col: Column | str, dtype: str = PRICE_TYPE) -> Column:
    """Read text as a decimal, rounding half up; malformed text fails the job."""
    return _c(col).cast(dtype)


def strict_date(col: Column | str) -> Column:
    """Read ``yyyy-MM-dd`` text as a date; anything else, also a year, a month or
    a date with a time, fails the job."""
    return F.to_date(_c(col), "yyyy-MM-dd")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is zero or either is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100`` as a double.

    The difference is taken exactly (decimals stay decimals) and only then
    converted, so the result does not depend on where the value came from.
    NULL on a NULL operand or a zero base.
    """
    return safe_div(current - previous, previous) * F.lit(100.0)


def round_half_up(col: Column, places: int) -> Column:
    """Round a double at ``places`` decimals, halves away from zero, at any size."""
    return F.round(col, places)


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-NULL values: exact sum, converted to double, divided by
    the count. NULL over no values."""
    c = _c(col)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def is_valid_flag(*cols: str) -> Column:
    """1 when every named column is non-NULL, else 0."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & F.col(name).isNotNull()
    return cond.cast("int")


def normalize_period(col: Column | str) -> Column:
    """A feed period as a date: ``yyyy-MM`` is that month's first day, ``yyyy``
    is 1 January, anything else is NULL. Trailing spaces are ignored."""
    p = F.rtrim(_c(col))
    day = (F.when(p.rlike("^[0-9]{4}-[0-9]{2}$"), F.concat(p, F.lit("-01")))
            .when(p.rlike("^[0-9]{4}$"), F.concat(p, F.lit("-01-01"))))
    return day.try_cast("date")


def month_start(col: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(col), "month")
