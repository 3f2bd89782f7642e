"""Top-n rankings from a factor model: products per user, users per product, and similar products.

A user's ranking orders all of the model's products by score, breaking ties by product code. ``demand`` is
``(user_id, depth)``: the users to rank for and the list length for each. Rankings are ``(user_id, rank, product, score)``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.lists import or_empty, ordered_list
from aislewise.functions.vectors import divide_vector, l2_norm
from aislewise.operators.factorization import FactorModel
from aislewise.operators.interactions import INTERACTION_KEY, products_per_user
from aislewise.operators.matching import exact_top_k
from aislewise.operators.shortlists import approximate_top_k
from aislewise.operators.similarity import COSINE_DECIMALS
from aislewise.runtime.scratch import materialize

RANKING_COLUMNS = ("user_id", "rank", "product", "score")


def build_top_n_requests(users: DataFrame, n: int) -> DataFrame:
    """Build a ``(user_id, depth)`` request for ``n`` products for each distinct user in ``users``."""
    return users.select("user_id").distinct().withColumn("depth", F.lit(n))


def build_popularity_model(users: DataFrame, popularity: DataFrame) -> FactorModel:
    """Build a single-factor model that gives all ``users`` the same ranking from ``(product, n_users)`` counts."""
    return FactorModel(
        users=users.select("user_id")
        .distinct()
        .withColumn("features", F.array(F.lit(1.0))),
        products=popularity.select(
            "product", F.array(F.col("n_users").cast("double")).alias("features")
        ),
    )


def rank_products(
    model: FactorModel,
    demand: DataFrame | int,
    seen: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return each user's top-ranked products, excluding the interactions in ``seen``.

    An integer ``demand`` requests that many products for every user in the model.
    """
    users = model.users.select("user_id", "features")
    users = (
        users.withColumn("depth", F.lit(demand))
        if isinstance(demand, int)
        else users.join(demand, "user_id")
    )
    excluded = None if seen is None else _as_exclusions(seen, "user_id", "product")
    queries = users.withColumnRenamed("user_id", "query")
    return exact_top_k(
        queries, _as_items(model.products, "product"), excluded, decimals
    ).toDF(*RANKING_COLUMNS)


def rank_positionally(
    model: FactorModel, demand: DataFrame, seen: DataFrame
) -> DataFrame:
    """Return each user's ranking after skipping as many top products as the user has interactions.

    This assumes that the model ranks seen products first. When it does not, seen products are
    recommended and better unseen ones are dropped, which is why it is not the default.
    """
    with_counts = demand.join(products_per_user(seen), "user_id", "left").fillna(
        0, ["n_products"]
    )
    offsets = materialize(
        with_counts.filter(F.col("n_products") < model.products.count())
    )
    extended_demand = offsets.select(
        "user_id", (F.col("n_products") + F.col("depth")).alias("depth")
    )
    ranking = rank_products(model, extended_demand).join(
        offsets.select("user_id", "n_products"), "user_id"
    )
    shifted = ranking.withColumn(
        "rank", (F.col("rank") - F.col("n_products")).cast("int")
    )
    return shifted.filter(F.col("rank") > 0).select(*RANKING_COLUMNS)


def rank_approximately(
    model: FactorModel, n: int, seen: DataFrame, recall: float, probe_fraction: float
) -> DataFrame:
    """Approximate :func:`rank_products` for all users, scoring only a shortlist that meets the target ``recall``."""
    queries = model.users.withColumnRenamed("user_id", "query")
    excluded = _as_exclusions(seen, "user_id", "product")
    items = _as_items(model.products, "product")
    return approximate_top_k(queries, items, excluded, n, recall, probe_fraction).toDF(
        *RANKING_COLUMNS
    )


def collect_recommendation_lists(ranking: DataFrame, users: DataFrame) -> DataFrame:
    """Add a rank-ordered, possibly empty ``products`` array to ``users``, which must have one row per user."""
    product_lists = ranking.groupBy("user_id").agg(
        ordered_list("product").alias("products")
    )
    return users.join(product_lists, "user_id", "left").withColumn(
        "products", or_empty("products")
    )


def count_leaks(ranking: DataFrame, seen: DataFrame) -> DataFrame:
    """Return ``(user_id, n_leaked)`` for users whose recommendations include products they have already seen."""
    leaks = ranking.join(seen, list(INTERACTION_KEY), "left_semi")
    return leaks.groupBy("user_id").agg(F.count("*").cast("int").alias("n_leaked"))


def rank_audiences(model: FactorModel, n: int, seen: DataFrame) -> DataFrame:
    """Return each product's top ``n`` users who have not seen it as ``(product, rank, user_id, score)``."""
    queries = model.products.select(
        F.col("product").alias("query"), "features", F.lit(n).alias("depth")
    )
    matches = exact_top_k(
        queries,
        _as_items(model.users, "user_id"),
        _as_exclusions(seen, "product", "user_id"),
    )
    return matches.toDF("product", "rank", "user_id", "score")


def find_nearest_products(product_vectors: DataFrame, n: int) -> DataFrame:
    """Return each product's nearest neighbors by cosine as ``(product, rank, sim, cosine)``, skipping zero vectors."""
    nonzero_vectors = product_vectors.withColumn("length", l2_norm("features")).filter(
        F.col("length") > 0
    )
    items = nonzero_vectors.select(
        F.col("product").alias("item"),
        divide_vector("features", "length").alias("features"),
    )
    queries = items.select(
        F.col("item").alias("query"), "features", F.lit(n).alias("depth")
    )
    self_pairs = _as_exclusions(product_vectors, "product", "product")
    matches = exact_top_k(queries, items, self_pairs, COSINE_DECIMALS)
    cosine = F.greatest(F.least("score", F.lit(1.0)), F.lit(-1.0))
    return matches.withColumn("score", cosine).toDF("product", "rank", "sim", "cosine")


def _as_items(vectors: DataFrame, key_col: str) -> DataFrame:
    return vectors.select(F.col(key_col).alias("item"), "features")


def _as_exclusions(df: DataFrame, query_col: str, item_col: str) -> DataFrame:
    return df.select(F.col(query_col).alias("query"), F.col(item_col).alias("item"))
