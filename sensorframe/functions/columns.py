"""Shared column expressions for validating readings, aligning times to the sampling grid and mapping codes to names."""

import math
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.study import RATE_HZ

# Matches a plain decimal number. A cast alone would also accept `1f`, `0x1p3` and `Infinity`.
DECIMAL_NUMBER_PATTERN = (
    r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
)


def is_finite(*cols: str | Column) -> Column:
    """Return true if no value is NaN or infinite. If any value is null, the result is null or false."""
    return reduce(operator.and_, (F.abs(col) < math.inf for col in cols))


def finite(name: str) -> Column:
    """Replace NaN and infinite values with null, since data loggers use them to mark missing values."""
    return F.when(is_finite(name), F.col(name)).alias(name)


def valid_conductance_or_null(name: str) -> Column:
    """Replace invalid skin conductance readings with null. A sensor without skin contact reads zero or less."""
    value = F.col(name)
    return F.when((value > 0) & (value < math.inf), value).alias(name)


def to_tick(seconds: str | Column, rate_hz: int | Column = RATE_HZ) -> Column:
    """Convert seconds to the nearest sampling tick, rounding half to even. Non-finite or out-of-range times give null."""
    ticks = (F.col(seconds) if isinstance(seconds, str) else seconds) * rate_hz
    return F.when(F.abs(ticks) < 4e18, F.rint(ticks).cast("long")).alias("tick")


def first_non_null(value: str | Column, order_by: str) -> Column:
    """Aggregate to the first non-null value. Unlike a window function, this is partially aggregated before the shuffle."""
    return F.min_by(value, F.when(F.isnotnull(value), F.col(order_by)))


def last_non_null(value: str | Column, order_by: str) -> Column:
    """Aggregate to the last non-null value."""
    return F.max_by(value, F.when(F.isnotnull(value), F.col(order_by)))


def map_code_to_name(code_col: str, codes_by_name: Mapping[str, list[int]]) -> Column:
    """Map each code to its name, or to null if the code is unknown."""
    return F.coalesce(
        *(
            F.when(F.col(code_col).isin(codes), name)
            for name, codes in codes_by_name.items()
        )
    )
