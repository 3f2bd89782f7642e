"""Encode products as dense 32-bit ids for the factor model. The dictionary is a table, always accessed by join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.interactions import valid_events
from aislewise.operators.ranking import add_row_index

MAX_PRODUCT_ID = 2**31 - 1


def assign_product_ids(
    products: DataFrame, sort_cols: Sequence[str] = ("product",), first_id: int = 0
) -> DataFrame:
    """Add a sequential ``product_id`` to distinct products, starting at ``first_id`` and ordered by ``sort_cols``."""
    indexed, n_products = add_row_index(products, sort_cols)
    if first_id + n_products - 1 > MAX_PRODUCT_ID:
        raise OverflowError(
            f"{first_id + n_products} products do not fit 32-bit product ids"
        )
    product_id = (F.col("position") + first_id).cast("int")
    return indexed.select(*products.columns, product_id.alias("product_id"))


def build_dictionary(interactions: DataFrame) -> DataFrame:
    """Build the ``(product, product_id)`` mapping, ordered by product code so the ids are deterministic."""
    return assign_product_ids(interactions.select("product").distinct())


def dictionary_additions(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return entries for products missing from ``dictionary``, continuing its ids by first load time and code."""
    products = (
        valid_events(events)
        .groupBy("product")
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    new_products = products.join(dictionary, "product", "left_anti")
    return assign_product_ids(
        new_products, ("first_loaded_at", "product"), first_id=dictionary.count()
    )


def encode_ratings(interactions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Encode interactions as ``(user_id, product_id, rating)``; the rating is 1 regardless of the view count."""
    encoded = interactions.join(dictionary, "product")
    return encoded.select("user_id", "product_id", F.lit(1.0).alias("rating"))
