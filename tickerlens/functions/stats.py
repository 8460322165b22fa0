"""Statistical aggregate expressions.

``corr`` raises under ANSI mode on a constant series, so correlation and
regression are written with ``try_divide`` over sample moments: a constant
series or fewer than two points gives NULL instead of an error. The moment
aggregates are numerically stable and merge partial results, so they run
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Sample covariance over the product of sample standard deviations;
    NULL with fewer than two pairs or when either series is constant."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def ols_slope(x: Column | str, y: Column | str) -> Column:
    """Least-squares slope of y on x; NULL when x has no variance."""
    return F.try_divide(F.covar_samp(x, y), F.var_samp(x))


def valid_price(value: Column | str) -> Column:
    """A usable price: present, a number and above zero. NaN is excluded
    explicitly because NaN compares greater than every number."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNotNull() & ~F.isnan(v) & (v > 0)
