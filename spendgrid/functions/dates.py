"""Calendar expressions: week and month buckets and readable month spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_sunday(date: Column) -> Column:
    """The Sunday that ends the Monday-to-Sunday week containing ``date``."""
    return F.next_day(F.date_sub(date, 1), "Sun")


def month_start(date: Column) -> Column:
    """First day of the calendar month of ``date``."""
    return F.trunc(date, "month")


def month_span_label(first: Column, last: Column) -> Column:
    """English names of the calendar months from ``first`` to ``last``.

    'April', 'April and May', 'April, May, and June 2026'; when the months
    span several years each name carries its year.
    """
    months = F.sequence(month_start(first), month_start(last), F.expr("INTERVAL 1 MONTH"))
    same_year = F.year(first) == F.year(last)
    names = F.when(
        same_year, F.transform(months, lambda m: F.date_format(m, "MMMM"))
    ).otherwise(F.transform(months, lambda m: F.date_format(m, "MMMM yyyy")))
    n = F.size(names)
    joined = (
        F.when(n == 1, F.try_element_at(names, F.lit(1)))
        .when(n == 2, F.concat_ws(" and ", names))
        .otherwise(F.concat(F.array_join(F.slice(names, 1, n - 1), ", "), F.lit(", and "), F.try_element_at(names, F.lit(-1))))
    )
    return F.when(same_year, F.concat_ws(" ", joined, F.year(last).cast("string"))).otherwise(joined)
