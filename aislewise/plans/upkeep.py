"""Stored results that are updated incrementally with each load instead of being fully recomputed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.dictionary import dictionary_additions
from aislewise.operators.estimates import daily_reach_sketches, estimate_reach
from aislewise.operators.interactions import users_per_product
from aislewise.operators.joins import semi_join, split_by_bloom_filter
from aislewise.operators.pair_updates import (
    compute_pair_increments,
    compute_pair_update,
)
from aislewise.operators.pairs import (
    Baskets,
    is_canonical_pair,
    pair_threshold,
    sum_pair_counts,
)
from aislewise.runtime.scratch import materialize_counted, scratch_scope
from aislewise.sources.models import INTERACTIONS_SCHEMA, PAIR_COUNTS_SCHEMA
from aislewise.sources.tables import TableStore, Table

MAX_COUNTED_BASKET = 512

_PAIR_COUNT_COLUMNS = ("product_a", "product_b", "n_users")


class AppendOnlyDictionary(Table):
    """A product dictionary whose ids never change once assigned."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "product STRING, product_id INT, first_loaded_at TIMESTAMP_NTZ"
        )

    def extend(self, events: DataFrame) -> None:
        """Append entries for the products in ``events`` that have no id yet."""
        with scratch_scope(self.store.spark):
            self.append(dictionary_additions(events, self.read()))


class DailyViewerSketches(Table):
    """Daily sketches of each product's distinct viewers. Replaying events does not change the estimates."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "product STRING, day DATE, users BINARY")

    def add(self, events: DataFrame) -> None:
        # Sort by day so that queries over short periods can skip older sketches using Parquet statistics.
        self.append(daily_reach_sketches(events).sortWithinPartitions("day"))

    def reach(self, end_date: date | None, periods: tuple[int, ...]) -> DataFrame:
        return estimate_reach(self.read(), end_date, periods)


class PairCountStore(TableStore):
    """Counts of all product pairs and their source interactions, updated atomically in one commit.

    Each commit stores count increments, so summing the ``counts`` table by pair equals a full recount.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, interactions=INTERACTIONS_SCHEMA, counts=PAIR_COUNTS_SCHEMA
        )

    def add(self, interactions: DataFrame) -> None:
        """Update the counts with the ``(user_id, product)`` rows that are not already stored."""
        if self.is_fragmented():
            self.replace(
                {"interactions": self.read("interactions"), "counts": self.counts()}
            )
        with scratch_scope(self.spark):
            new_interactions, increments = compute_pair_increments(
                self.read("interactions"), interactions
            )
            self.append(
                {
                    "interactions": new_interactions,
                    "counts": increments.toDF(*_PAIR_COUNT_COLUMNS),
                }
            )

    def counts(self) -> DataFrame:
        """Return the current totals as ``(product_a, product_b, n_users)``."""
        return _sum_deltas(self.read("counts"))

    def last_growth(self) -> DataFrame:
        """Return ``(product_a, product_b, n_before, n_after)`` for pairs incremented by the last :meth:`add`."""
        commits = self.live_commits()
        pair_keys = _PAIR_COUNT_COLUMNS[:2]
        increments = self.read("counts", commits[-1:])
        prior_counts, _ = split_by_bloom_filter(
            self.read("counts", commits[:-1]), increments, pair_keys
        )
        combined = prior_counts.withColumn("n_old", F.col("n_users")).unionByName(
            increments.withColumn("n_old", F.lit(0))
        )
        totals = combined.groupBy(*pair_keys).agg(
            F.sum("n_old").alias("n_before"), F.sum("n_users").alias("n_after")
        )
        return totals.filter(F.col("n_after") > F.col("n_before"))


class FrequentPairState(TableStore):
    """Streaming state for computing exact counts of the pairs above ``support`` that a batch may have changed.

    Users with more than ``max_basket`` products are stored as product lists instead of pairs, which would
    grow quadratically with a crawler's history. The limit does not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        support: float,
        max_basket: int = MAX_COUNTED_BASKET,
    ):
        user_counts_schema = "product STRING, n_users BIGINT"
        super().__init__(
            spark,
            path,
            interactions=INTERACTIONS_SCHEMA,
            counts=PAIR_COUNTS_SCHEMA,
            heavy=INTERACTIONS_SCHEMA,
            users=user_counts_schema,
        )
        self._support = support
        self._max_basket = self.newest_facts().get("max_basket", max_basket)

    def threshold(self) -> int:
        """Return the number of shared users that a pair must exceed, as of the last batch."""
        return self.newest_facts().get("threshold", 0)

    def add(self, interactions: DataFrame) -> DataFrame:
        """Add interactions not already stored; return the pairs above the threshold among their users' products."""
        if self.is_fragmented():
            interaction_tables = {
                name: self.read(name) for name in ("interactions", "heavy")
            }
            count_tables = {
                name: _sum_deltas(self.read(name)) for name in ("counts", "users")
            }
            self.replace(interaction_tables | count_tables, **self.newest_facts())
        update = compute_pair_update(
            self.read("interactions"), interactions, self._max_basket
        )
        n_interactions = (
            self.newest_facts().get("n_covered", 0) + update.interactions.count()
        )
        threshold = pair_threshold(self._support, n_interactions)
        if threshold < self.threshold():
            raise ValueError(
                f"the pairs in {self.path} were chosen at a higher support"
            )
        deltas = vars(update) | {"users": users_per_product(update.interactions)}
        self.append(
            deltas,
            max_basket=self._max_basket,
            n_covered=n_interactions,
            threshold=threshold,
        )

        user_counts = _sum_deltas(
            semi_join(self.read("users"), update.touched, ["product"])
        )
        frequent_products, n_frequent = materialize_counted(
            user_counts.filter(F.col("n_users") > threshold)
        )

        def filter_frequent(df: DataFrame, column: str) -> DataFrame:
            return df.join(
                frequent_products.select(F.col("product").alias(column)),
                column,
                "left_semi",
            )

        pair_counts = filter_frequent(
            filter_frequent(self.read("counts").toDF("a", "b", "n"), "a"), "b"
        )
        heavy_user_items = filter_frequent(
            self.read("heavy").toDF("user_id", "item"), "item"
        )
        return (
            Baskets(heavy_user_items, is_canonical_pair(), n_items=n_frequent)
            .pairs_above(threshold, pair_counts)
            .toDF(*_PAIR_COUNT_COLUMNS)
        )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    """Sum signed ``n_users`` deltas by key and keep positive totals. ``n_users`` must be the last column."""
    return (
        deltas.groupBy(deltas.columns[:-1])
        .agg(F.sum("n_users").alias("n_users"))
        .filter(F.col("n_users") > 0)
    )
