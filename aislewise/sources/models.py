"""Versioned storage for factor models. Each save commits all of a model's tables as one version."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.factorization import FactorModel
from aislewise.sources.exports import ResultFiles
from aislewise.sources.shop import read_table
from aislewise.sources.tables import Commit, TableStore

INTERACTIONS_SCHEMA = "user_id BIGINT, product STRING"
PAIR_COUNTS_SCHEMA = "product_a STRING, product_b STRING, n_users BIGINT"

QUERYABLE_TABLES = ("user_product_counts", "similar_lists")


def read_stored_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the pretrained vectors supplied with the shop's tables."""
    return FactorModel(
        *(
            read_table(spark, data_dir, name)
            for name in ("user_vectors", "product_vectors")
        )
    )


def model_to_tables(model: FactorModel) -> dict[str, DataFrame]:
    """Convert a trained model to the tables of a :class:`ModelStore`."""
    return {
        "user_vectors": model.users,
        "product_vectors": model.products,
        "dictionary": model.products,
    }


class ModelStore(TableStore):
    """Versioned store for a model, its product dictionary and any tables declared in ``extra_schemas``."""

    def __init__(self, spark: SparkSession, path: str, **extra_schemas: str):
        features_ddl = "n_interactions BIGINT, features ARRAY<FLOAT>"
        super().__init__(
            spark,
            path,
            user_vectors=f"user_id BIGINT, {features_ddl}",
            product_vectors=f"product STRING, product_id INT, {features_ddl}",
            dictionary="product STRING, product_id INT",
            **extra_schemas,
        )

    def save(self, model: FactorModel, **metadata: Any) -> Commit:
        return self.replace(model_to_tables(model), **metadata)

    def newest(self) -> Commit:
        commits = self.live_commits()
        if not commits:
            raise FileNotFoundError(f"no model has been saved in {self.path}")
        return commits[-1]

    def load(self, version: Commit | None = None) -> FactorModel:
        """Load the given model version, defaulting to the latest."""
        commits = [version or self.newest()]
        return FactorModel(
            self.read("user_vectors", commits), self.read("product_vectors", commits)
        )


class ReleaseStore(ModelStore):
    """The artifacts needed to serve requests, published by a retraining run under its ``output`` folder."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(
            spark,
            f"{output}/releases",
            interactions=INTERACTIONS_SCHEMA,
            user_product_counts="user_id BIGINT, n_products BIGINT",
            similar_pairs=PAIR_COUNTS_SCHEMA,
            similar_lists="product STRING, sims ARRAY<STRING>",
        )
        self.files = ResultFiles(spark, output)

    def publish(self, database: str | None = None) -> None:
        """Publish the staged files of committed releases, and point the SQL views at the latest release.

        Only the latest release replaces existing files. Drafts of uncommitted releases are not published.
        """
        pending_drafts = self.files.unpublished_drafts()
        for release in self.commits() if pending_drafts else ():
            if (draft := self.facts(release).get("draft")) in pending_drafts:
                self.files.publish(draft, only_pairs=release != self.newest())
        for name in QUERYABLE_TABLES if self.live_commits() else ():
            self.register(name, view=name, database=database)
