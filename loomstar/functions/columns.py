"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import STATUS_COUNT_COLUMNS

# Share of an order's value the marketplace keeps.
PLATFORM_FEE_RATE = Decimal("0.1")

KEY_SEPARATOR = " | "


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def completion_days(completed: str | Column = "order_completion_date",
                    created: str | Column = "order_created_date") -> Column:
    """Whole days from creation to completion; NULL without a completion date, may be negative."""
    return F.datediff(col(completed), col(created))


def report_period(created: str | Column = "order_created_date") -> Column:
    """The creation month as text, such as ``2024-01``."""
    return F.date_format(col(created), "yyyy-MM")


def status_is(value: str, status: str | Column = "order_status") -> Column:
    """Exact, case- and blank-sensitive status test; NULL status is false."""
    return F.coalesce(col(status) == F.lit(value), F.lit(False))


def status_counts(status: str | Column = "order_status",
                  names: dict[str, str] | None = None) -> list[Column]:
    """One exact-match counter per recognised status, 0 when absent."""
    return [F.count_if(status_is(value, status)).alias(name)
            for value, name in (names or STATUS_COUNT_COLUMNS).items()]


def other_status_count(status: str | Column = "order_status", alias: str = "other_status") -> Column:
    """Rows whose status is NULL or none of the recognised values."""
    known = F.coalesce(col(status).isin(list(STATUS_COUNT_COLUMNS)), F.lit(False))
    return F.count_if(~known).alias(alias)


def platform_fee(amount: str | Column) -> Column:
    """The platform's cut of an amount, rounded half away from zero to a whole number."""
    return F.round(col(amount) * F.lit(PLATFORM_FEE_RATE), 0).cast("bigint")


def mean_price(total: str | Column, count: str | Column, scale: int = 2,
               precision: int = 10) -> Column:
    """Exact decimal mean, rounded half away from zero once."""
    return F.round(col(total) / col(count), scale).cast(f"decimal({precision},{scale})")


def rounded_days(value: str | Column, precision: int = 10, scale: int = 1) -> Column:
    """A day statistic rounded half away from zero to one decimal."""
    return F.round(col(value), scale).cast(f"decimal({precision},{scale})")


def as_text(c: str | Column, data_type: str) -> Column:
    """Render a key part as text: dates as yyyy-MM-dd, prices with two decimals."""
    if data_type == "date":
        return F.date_format(col(c), "yyyy-MM-dd")
    if data_type.startswith("decimal"):
        return col(c).cast("decimal(38,2)").cast("string")
    return col(c).cast("string")


def key_text(parts: list[tuple[str, str]]) -> Column:
    """Join typed key parts with `` | ``; a NULL part is written as the empty string."""
    return F.concat_ws(KEY_SEPARATOR, *[F.coalesce(as_text(c, t), F.lit("")) for c, t in parts])


def normalize_text(c: str | Column) -> Column:
    """Trim, collapse inner white space to one blank and lower-case."""
    return F.lower(F.trim(F.regexp_replace(col(c), r"\s+", " ")))


def normalize_email(c: str | Column) -> Column:
    """Strip surrounding white space and lower-case."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    """True when two values differ, NULL against NULL being equal."""
    return ~col(a).eqNullSafe(col(b))
