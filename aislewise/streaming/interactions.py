"""Results updated incrementally from the log's view events, without a full rebuild.

Duplicate views must be detected however late they arrive, so a watermark cannot bound the state.
Interactions are therefore kept in a Parquet table rather than in a state store. Each micro-batch
filters the table to its own users without shuffling the other rows, and writes only the changes.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.lists import ordered_list
from aislewise.operators.events import VIEW, extract_events, parse_log
from aislewise.operators.factorization import FactorModel, FoldIn
from aislewise.operators.interactions import (
    INTERACTION_KEY,
    distinct_interactions,
    valid_events,
)
from aislewise.operators.joins import bloom_semi_join
from aislewise.operators.ranking import top_n_per_group
from aislewise.operators.recommendations import rank_products
from aislewise.operators.similarity import symmetrize_pairs
from aislewise.plans.upkeep import MAX_COUNTED_BASKET, FrequentPairState
from aislewise.runtime.scratch import materialize, scratch_scope
from aislewise.settings import DEFAULTS
from aislewise.sources.inbox import Inbox
from aislewise.sources.models import INTERACTIONS_SCHEMA
from aislewise.sources.tables import KeyedTable, Table
from aislewise.streaming.batches import for_each_batch

# Rank refreshed scores at this precision so that floating-point summation order does not decide ties.
SCORE_DECIMALS = 9


class ViewStreamConsumer(ABC):
    """Base class for a result in ``folder`` that is bootstrapped from stored views and updated from the log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, inbox: Inbox, stored_views_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. The stored views are read only on the first start."""
        with scratch_scope(self.spark):
            self._prepare(distinct_interactions(stored_views_df))
        views_df = valid_events(
            extract_events(parse_log(inbox.stream()), [VIEW])
        ).select(*INTERACTION_KEY)
        return for_each_batch(
            views_df, f"{self.folder}/progress", interval, self._update
        )

    @abstractmethod
    def _prepare(self, interactions_df: DataFrame) -> None:
        """Initialize any missing tables from the stored interactions."""

    @abstractmethod
    def _update(self, batch_df: DataFrame) -> None:
        """Process a batch of ``(user_id, product)`` rows, which may be duplicated or already stored."""


class InteractionFeed(ViewStreamConsumer):
    """Appends each new user-product pair to a table the first time it appears in the log."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._interactions = Table(
            spark, f"{folder}/interactions", f"{INTERACTIONS_SCHEMA}, from_log BOOLEAN"
        )

    def new_interactions(self) -> DataFrame:
        """Return the pairs from the log that were not in the initial stored views."""
        return self._interactions.read().filter("from_log").select(*INTERACTION_KEY)

    def _prepare(self, interactions_df: DataFrame) -> None:
        if not self._interactions.exists():
            self._interactions.replace(
                interactions_df.withColumn("from_log", F.lit(False))
            )

    def _update(self, batch_df: DataFrame) -> None:
        self._interactions.append_missing(
            batch_df.distinct().withColumn("from_log", F.lit(True)), INTERACTION_KEY
        )

    def _history_of(self, users_df: DataFrame) -> DataFrame:
        return bloom_semi_join(self._interactions.read(), users_df, ["user_id"])


class _UpsertTable(KeyedTable):
    """A table keyed on its first column, with last-write-wins upserts."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(
            spark, path, f"{schema}, version BIGINT", schema.split()[0], ["version"]
        )

    def upsert(self, updates_df: DataFrame) -> None:
        super().upsert(
            updates_df.withColumn("version", F.lit(self.store.next_number()))
        )


class LiveUserCounts(InteractionFeed):
    """Maintains an exact count of distinct viewed products per user."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = _UpsertTable(
            spark, f"{folder}/counts", "user_id BIGINT, n_products BIGINT, n_new BIGINT"
        )

    def counts(self) -> DataFrame:
        """Return ``(user_id, n_products, n_new)``, where ``n_new`` counts products seen only in the log."""
        return self._counts.read().drop("version")

    def _prepare(self, interactions_df: DataFrame) -> None:
        super()._prepare(interactions_df)
        if not self._counts.exists():
            self._recount(self._interactions.read())

    def _update(self, batch_df: DataFrame) -> None:
        super()._update(batch_df)
        self._recount(self._history_of(batch_df))

    def _recount(self, history_df: DataFrame) -> None:
        count_exprs = F.count("*").alias("n_products"), F.count_if("from_log").alias(
            "n_new"
        )
        self._counts.upsert(history_df.groupBy("user_id").agg(*count_exprs))


class LiveRecommendations(InteractionFeed):
    """Recomputes the vector and recommendations of each user in the log, with product vectors held fixed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        product_vectors: DataFrame,
        n: int = DEFAULTS.n_recommendations,
    ):
        super().__init__(spark, folder)
        entries_field = "entries ARRAY<STRUCT<rank INT, product STRING, score DOUBLE>>"
        self._lists = _UpsertTable(
            spark, f"{folder}/recommendations", f"user_id BIGINT, {entries_field}"
        )
        self._product_vectors = product_vectors
        self._fold_in = FoldIn(product_vectors)
        self._n = n

    def recommendations(self) -> DataFrame:
        """Return the current recommendations as ``(user_id, rank, product, score)``."""
        return self._lists.read().select("user_id", F.inline("entries"))

    def _update(self, batch_df: DataFrame) -> None:
        super()._update(batch_df)
        history_df = materialize(self._history_of(batch_df).select(*INTERACTION_KEY))
        model = FactorModel(
            self._fold_in.user_vectors(history_df), self._product_vectors
        )
        top_df = rank_products(model, self._n, history_df, SCORE_DECIMALS)
        lists_df = top_df.groupBy("user_id").agg(
            ordered_list(F.struct("rank", "product", "score")).alias("entries")
        )
        # Left join so a user who has now viewed every product gets null entries, overwriting their stale list.
        self._lists.upsert(
            model.users.select("user_id").join(lists_df, "user_id", "left")
        )


class LiveSimilarProducts(ViewStreamConsumer):
    """Updates stored pair counts and re-ranks only the lists of products viewed by a batch's users.

    Counts never decrease, so a product's top neighbors come from its previous list or its updated pairs.
    The support threshold never decreases either, so it is applied at read time to truncate the stored lists.
    """

    VIEW_NAME = "live_similar_products"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        support: float = DEFAULTS.pair_support,
        n: int = DEFAULTS.max_sims,
        max_basket: int = MAX_COUNTED_BASKET,
    ):
        super().__init__(spark, folder)
        self._pairs = FrequentPairState(spark, f"{folder}/pairs", support, max_basket)
        entries_field = "entries ARRAY<STRUCT<rank INT, sim STRING, n_users BIGINT>>"
        self.lists = _UpsertTable(
            spark, f"{folder}/lists", f"product STRING, {entries_field}"
        )
        self._n = n

    def similar_products(self) -> DataFrame:
        """Return the ``(product, rank, sim, n_users)`` rows above the current support threshold."""
        entries_df = self.lists.read().select("product", F.inline("entries"))
        return entries_df.filter(F.col("n_users") > self._pairs.threshold())

    def _prepare(self, interactions_df: DataFrame) -> None:
        if not self.lists.exists():
            self._update(interactions_df)
        self.similar_products().createOrReplaceTempView(self.VIEW_NAME)

    def _update(self, batch_df: DataFrame) -> None:
        new_df = materialize(symmetrize_pairs(self._pairs.add(batch_df)))
        old_df = bloom_semi_join(self.lists.all_versions(), new_df, ["product"]).select(
            "product", F.inline("entries")
        )
        pairs_df = (
            new_df.unionByName(old_df.drop("rank"))
            .groupBy("product", "sim")
            .agg(F.max("n_users").alias("n"))
        )
        top_df = top_n_per_group(pairs_df, "product", [F.desc("n"), "sim"], self._n)
        self.lists.upsert(
            top_df.groupBy("product").agg(
                ordered_list(F.struct("rank", "sim", "n")).alias("entries")
            )
        )
        self.similar_products().createOrReplaceTempView(self.VIEW_NAME)
