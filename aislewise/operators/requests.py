"""Batch responses to logged lookup requests. Duplicate requests are answered once.

Products are ranked once per user, regardless of request count. The ranking is truncated into shortlists with
power-of-two lengths, and each request joins the shortest one guaranteed to cover it. This avoids replicating a
crawler's history per request, and a request for the whole catalogue does not inflate the user's other requests.
"""

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.lists import or_empty, ordered_list, take
from aislewise.operators.factorization import FactorModel
from aislewise.operators.interactions import (
    INTERACTION_KEY,
    products_per_user,
    users_per_product,
)
from aislewise.operators.joins import skew_join
from aislewise.operators.ranking import add_row_index
from aislewise.operators.recommendations import (
    build_popularity_model,
    rank_positionally,
    rank_products,
)
from aislewise.operators.similarity import symmetrize_pairs
from aislewise.runtime.scratch import materialize
from aislewise.runtime.session import run_concurrently

# Placeholder for requests without a user id. It is outside the 32-bit range, so it matches no interactions.
_SENTINEL_USER_ID = -(2**63)

# Sentinel timeline position for products that the user never sees.
_MAX_TIMESTAMP = 2**63 - 1


def _normalize_reco_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, set null or negative ``n_wanted`` to 0, and replace null item lists with empty ones."""
    return requests.distinct().withColumns(
        {
            "n_wanted": F.greatest("n_wanted", F.lit(0)).cast("bigint"),
            "current_items": or_empty("current_items"),
        }
    )


def _required_depth() -> Column:
    return F.col("n_wanted") + F.size("current_items")


def compute_ranking_depths(requests: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return ``(request_id, n_seen, n_candidates)``: the maximum ranking depth each request may need."""
    with_counts = skew_join(
        _normalize_reco_requests(requests),
        products_per_user(interactions),
        ["user_id"],
        "left",
    )
    n_seen = F.coalesce("n_products", F.lit(0))
    return with_counts.select(
        "request_id",
        n_seen.alias("n_seen"),
        (_required_depth() + n_seen).alias("n_candidates"),
    )


def current_items(requests: DataFrame) -> DataFrame:
    """Explode each request's ``current_items`` into ``(request_id, item_no, product)`` rows."""
    deduplicated = requests.select("request_id", "current_items").distinct()
    exploded = deduplicated.select(
        "request_id", F.posexplode("current_items").alias("place", "product")
    )
    return exploded.select(
        "request_id", (F.col("place") + 1).alias("item_no"), "product"
    )


def find_unknown_items(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the :func:`current_items` rows whose product is null or missing from ``products``."""
    return (
        current_items(requests)
        .join(products, "product", "left_anti")
        .select("request_id", "item_no", "product")
    )


def answer_similar(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Add ``is_known`` and the ``sims`` list to each request. ``lists`` must have a row for every known product.

    If both inputs have a ``rebuild_id``, it is added to the join key to select that version of the lists.
    """
    join_keys = [name for name in ("rebuild_id", "product") if name in lists.columns]
    joined = skew_join(
        requests.distinct(), lists.select(*join_keys, "sims"), join_keys, "left"
    )
    return joined.withColumns(
        {"is_known": F.col("sims").isNotNull(), "sims": or_empty("sims")}
    )


def answer_reco(
    requests: DataFrame, model: FactorModel, seen: DataFrame, positional: bool = False
) -> DataFrame:
    """Return ``(request_id, is_known, products)``: top products, excluding ``seen`` and the current items."""
    rank_fn = rank_positionally if positional else rank_products
    prepared_requests = _with_depths(requests)
    depths = prepared_requests.select("user_id", "depth").dropna().distinct()
    ranking = rank_fn(
        model, depths.groupBy("user_id").agg(F.max("depth").alias("depth")), seen
    )
    entries = ranking.join(depths, "user_id").filter(F.col("rank") <= F.col("depth"))
    with_shortlists = _with_shortlists(
        prepared_requests, model, entries, ["user_id", "depth"], F.col("product")
    )
    return _answers(with_shortlists, F.col("shortlist"))


def answer_reco_as_of(
    requests: DataFrame, model: FactorModel, seen: DataFrame
) -> DataFrame:
    """Point-in-time variant of :func:`answer_reco`: a product counts as seen from its ``first_loaded_at`` onward.

    Products seen before a user's first request are excluded from the ranking. The user's requests and the views
    between them form a timeline, which is split into slices as long as the request depth. A slice's shortlist holds
    only entries that are among the top unseen products at some point in that slice: at most twice the depth.
    """
    prepared_requests = _with_depths(requests)
    time_ranges = prepared_requests.groupBy("user_id").agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last")
    )
    loaded_at = F.col("first_loaded_at")
    history = skew_join(seen, time_ranges, ["user_id"]).filter(
        loaded_at <= F.col("last")
    )
    history = materialize(history.join(model.products, "product", "left_semi"))
    seen_before = history.filter(loaded_at <= F.col("first"))
    seen_between = history.filter(loaded_at > F.col("first"))

    views = seen_between.select(*INTERACTION_KEY, loaded_at.alias("requested_at"))
    sort_keys = ["user_id", "requested_at", F.asc_nulls_first("request_id"), "product"]
    timeline, _ = add_row_index(
        prepared_requests.unionByName(views, allowMissingColumns=True), sort_keys
    )
    prepared_requests = timeline.filter(F.isnotnull("request_id")).withColumn(
        "slice", F.expr("position div depth")
    )
    views = timeline.filter(F.isnull("request_id")).select(
        *INTERACTION_KEY, F.col("position").alias("seen_at")
    )

    periods = (
        prepared_requests.dropna(subset="depth")
        .groupBy("user_id", "depth")
        .agg(F.min("position"), F.max("position"))
    )
    periods = periods.toDF("user_id", "depth", "first", "last").join(
        products_per_user(views), "user_id", "left"
    )
    periods = materialize(
        periods.withColumn("reach", F.col("depth") + F.zeroifnull("n_products"))
    )
    ranking = rank_products(
        model,
        periods.groupBy("user_id").agg(F.max("reach").alias("depth")),
        seen_before,
    )
    ranking = ranking.join(views, list(INTERACTION_KEY), "left").withColumn(
        "seen_at", F.nvl("seen_at", F.lit(_MAX_TIMESTAMP))
    )

    entries = _explode_by_time_slice(
        ranking.join(periods, "user_id").filter(F.col("rank") <= F.col("reach"))
    )
    with_shortlists = _with_shortlists(
        prepared_requests,
        model,
        entries,
        ["user_id", "depth", "slice"],
        F.struct("product", "seen_at"),
    )
    return _answers(
        with_shortlists,
        F.filter("shortlist", lambda entry: entry["seen_at"] > F.col("position"))[
            "product"
        ],
    )


def _explode_by_time_slice(ranking: DataFrame) -> DataFrame:
    """Emit one row per entry and slice, from when the entry joins the top ``depth`` unseen until it is seen."""

    @F.arrow_udf("array<bigint>")
    def start_positions_udf(seen_at_lists: pa.Array, depths: pa.Array) -> pa.Array:
        def compute_start_positions(seen_at: list[int], depth: int) -> list[int]:
            heap = sorted(seen_at[:depth])
            return [0] * len(heap) + [
                heapq.heapreplace(heap, max(pos, heap[0])) for pos in seen_at[depth:]
            ]

        return pa.array(
            map(compute_start_positions, seen_at_lists.to_pylist(), depths.to_pylist()),
            pa.list_(pa.int64()),
        )

    period_keys = ["user_id", "depth", "first", "last"]
    lists = ranking.groupBy(period_keys).agg(
        ordered_list(F.struct("rank", "product", "seen_at")).alias("entry")
    )
    lists = lists.withColumn("since", start_positions_udf("entry.seen_at", "depth"))
    entries = lists.select(
        *period_keys, F.inline(F.arrays_zip("entry", "since"))
    ).select(
        *period_keys,
        "entry.*",
        F.greatest("since", "first").alias("start"),
        F.least("entry.seen_at", "last").alias("stop")
    )
    return entries.filter("start <= stop").selectExpr(
        "*", "explode(sequence(start div depth, stop div depth)) AS slice"
    )


def answer_cold_start(
    requests: DataFrame, interactions: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return ``(request_id, products, n_similar)`` recommendations without a factor model.

    Products similar to the request's current items come first, ranked by shared-user count, followed by
    the most popular products. The user's seen products and the current items are excluded.
    """
    requests = materialize(
        requests.distinct().withColumn(
            "user_id", F.coalesce("user_id", F.lit(_SENTINEL_USER_ID))
        )
    )
    popularity = materialize(users_per_product(interactions))
    similar, popular = run_concurrently(
        requests.sparkSession,
        [
            lambda: materialize(
                _find_similar_to_current_items(
                    requests, interactions, pairs, popularity
                )
            ),
            lambda: answer_reco(
                requests, build_popularity_model(requests, popularity), interactions
            ),
        ],
    )
    joined = popular.join(similar, "request_id", "left").withColumn(
        "similar", or_empty("similar")
    )
    products = take(F.array_union("similar", "products"), F.size("products"))
    return joined.select(
        "request_id",
        products.alias("products"),
        F.size("similar").cast("bigint").alias("n_similar"),
    )


def _find_similar_to_current_items(
    requests: DataFrame,
    interactions: DataFrame,
    pairs: DataFrame,
    popularity: DataFrame,
) -> DataFrame:
    """Return ``(request_id, similar)``. Each request has fewer than ``1 / pair_support`` candidates."""
    nonempty_requests = _normalize_reco_requests(requests).filter(F.col("n_wanted") > 0)
    item = F.explode(F.array_distinct("current_items"))
    request_items = nonempty_requests.select(
        "request_id", "user_id", "n_wanted", item.alias("product")
    )
    affinities = (
        skew_join(request_items, symmetrize_pairs(pairs), ["product"])
        .groupBy("request_id", "user_id", "n_wanted", F.col("sim").alias("product"))
        .agg(F.sum("n_users").alias("affinity"))
        .join(request_items, ["request_id", "product"], "left_anti")
        .join(interactions, list(INTERACTION_KEY), "left_anti")
        .join(popularity, "product")
    )
    sorted_products = ordered_list(
        "product", F.struct(-F.col("affinity"), -F.col("n_users"))
    )
    lists = affinities.groupBy("request_id", "n_wanted").agg(
        sorted_products.alias("candidates")
    )
    return lists.select(
        "request_id", take(F.col("candidates"), F.col("n_wanted")).alias("similar")
    )


def _with_depths(requests: DataFrame) -> DataFrame:
    """Normalize requests and add ``depth``: the required depth rounded up to a power of two, null if ``n_wanted`` is 0."""
    power_of_two = F.pow(F.lit(2), F.length(F.bin(_required_depth() - 1))).cast(
        "bigint"
    )
    return materialize(
        _normalize_reco_requests(requests).withColumn(
            "depth", F.when(F.col("n_wanted") > 0, power_of_two)
        )
    )


def _with_shortlists(
    requests: DataFrame,
    model: FactorModel,
    entries: DataFrame,
    join_keys: list[str],
    entry_col: Column,
) -> DataFrame:
    """Add ``is_known`` and ``shortlist``: the ``entries`` matching each request on ``join_keys``, sorted by rank."""
    shortlists = entries.groupBy(join_keys).agg(
        ordered_list(entry_col).alias("shortlist")
    )
    flagged = skew_join(
        requests,
        model.users.select("user_id", F.lit(True).alias("is_known")),
        ["user_id"],
        "left",
    )
    return skew_join(flagged.fillna(False, ["is_known"]), shortlists, join_keys, "left")


def _answers(listed: DataFrame, candidates: Column) -> DataFrame:
    remaining = listed.withColumn(
        "remaining", F.array_except(or_empty(candidates), "current_items")
    )
    return remaining.select(
        "request_id",
        "is_known",
        take(F.col("remaining"), F.col("n_wanted")).alias("products"),
    )
