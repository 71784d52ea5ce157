"""Exact money arithmetic and report formatting.

Money stays in decimals end to end; Spark's ``round`` on a decimal rounds
half-up, which is the rounding the payroll rules ask for.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantilla.functions.text import col_of

# Employee social-security (IGSS) contribution rate.
IGSS_EMPLOYEE_RATE = Decimal("0.0483")
# Statutory monthly incentive bonus, in quetzales.
STATUTORY_BONUS = Decimal("250.00")


def to_cents(value: Column, scale: int = 2, precision: int = 10) -> Column:
    """Round half-up to ``scale`` decimals and narrow to ``decimal(precision, scale)``.

    Values that do not fit become NULL instead of failing the job.
    """
    return F.round(value, scale).try_cast(f"decimal({precision},{scale})")


def rate_of(base: Column | str, rate: Decimal) -> Column:
    """``base x rate`` rounded half-up to cents."""
    return to_cents(col_of(base) * F.lit(rate))


def quetzales(amount: Column | str) -> Column:
    """``Q 12,345.60``: comma thousands separators and two decimals."""
    return F.concat(F.lit("Q "), F.format_number(F.round(col_of(amount), 2), 2))
