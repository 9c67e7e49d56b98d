"""Money and ratio expressions shared by the reports.

Money is summed in decimal, then cast to double and divided, so averages
agree bit for bit with a SQL engine that sums decimals exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Type of a money total: what summing decimal(18,4) line amounts gives.
MONEY_TOTAL = T.DecimalType(28, 4)


def money_total(column: Column | str) -> Column:
    """Sum of money already summed once (e.g. order totals), kept as a line-level total's type.

    Re-summing partial sums widens the decimal type; the total itself is the
    same exact value a direct sum of the lines gives, and fits the same type.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.sum(col).cast(MONEY_TOTAL)


def as_double(column: Column | str) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return col.cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def year_month_index(date_col: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(col) * 12 + F.month(col) - 1
