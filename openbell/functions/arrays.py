"""Column expressions for short numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from openbell.functions.numeric import as_column, is_finite


def collect_sorted(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate a group's non-null values into an array sorted by `order_by`.

    The whole group is collected into one row, so the caller must ensure its size is bounded.
    """
    value = as_column(value)
    entry = struct(as_column(order_by).alias("order"), value.alias("value"))
    return sort_array(collect_list(when(value.isNotNull(), entry)))["value"]


def array_sum(values: Column) -> Column:
    """Return the sum of an array's non-null elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0)))


def dot_product(weights: Column, values: Column) -> Column:
    """Return the dot product over the indices present in both arrays."""
    return array_sum(transform(weights, lambda weight, i: weight * get(values, i)))


def imputed_tail(values: Column, length: int) -> Column:
    """Return the last `length` elements, forward- then back-filling null and non-finite values."""
    offset = size(values) - length

    def fill_value(i: Column) -> Column:
        preceding = F.filter(F.slice(values, 1, offset + i), is_finite)
        return coalesce(
            try_element_at(preceding, lit(-1)), get(finite_elements(values), 0)
        )

    return transform(
        F.slice(values, -length, length),
        lambda x, i: when(is_finite(x), x).otherwise(fill_value(i)),
    )


def finite_elements(values: Column) -> Column:
    """Remove null, NaN and infinite elements from an array."""
    return F.filter(values, is_finite)
