"""Building and joining short ordered lists of product codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_list(value: Column | str, order_by: Column | str = "rank") -> Column:
    """Aggregate a group of bounded size into an array of its values, sorted ascending by ``order_by``."""
    entry = F.named_struct(F.lit("order"), order_by, F.lit("value"), value)
    return F.sort_array(F.collect_list(entry)).getField("value")


def or_empty(codes: Column | str) -> Column:
    """Coalesce a null array of codes to an empty array."""
    return F.coalesce(codes, F.array().cast("array<string>"))


def comma_join(codes: Column | str) -> Column:
    """Join the codes with commas; a null or empty array gives an empty string."""
    return F.concat_ws(",", codes)


def take(values: Column, n: Column) -> Column:
    """Return the first ``n`` values of an array, for any non-negative 64-bit ``n``."""
    return F.slice(values, 1, F.least(n, F.size(values)).cast("int"))
