"""Answering the logged lookup calls in bulk."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.lists import comma_join
from aislewise.operators import requests
from aislewise.operators.dictionary import build_dictionary
from aislewise.operators.interactions import (
    distinct_interactions,
    events_for_users,
    valid_events,
)
from aislewise.operators.pairs import frequent_pairs
from aislewise.operators.similarity import fill_missing_lists, similar_lists
from aislewise.queries.common import (
    LONG_TAIL_PAIR_SUPPORT,
    read_interactions,
    response_status,
)
from aislewise.runtime.scratch import materialize, scratch_folder
from aislewise.settings import DEFAULTS
from aislewise.sources.models import read_stored_model
from aislewise.sources.shop import read_table
from aislewise.sources.tables import write_table


def _product_list_columns() -> tuple[Column, Column]:
    return comma_join("products").alias("products"), F.size("products").cast(
        "bigint"
    ).alias("n_products")


def _read_request_user_interactions(calls: DataFrame, data_dir: str) -> DataFrame:
    return distinct_interactions(
        events_for_users(
            read_table(calls.sparkSession, data_dir, "product_views"), calls
        )
    )


def user_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recommendation call, how many products the user has seen and how deep the ranking must go."""
    calls = read_table(spark, data_dir, "reco_requests")
    return requests.compute_ranking_depths(
        calls, _read_request_user_interactions(calls, data_dir)
    )


def encode_request_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the codes in recommendation calls to dictionary ids, and set the unknown ones aside."""
    dictionary = build_dictionary(
        valid_events(read_table(spark, data_dir, "product_views"))
    )
    items = requests.current_items(read_table(spark, data_dir, "reco_requests"))
    encoded = materialize(
        items.join(dictionary, "product", "left").select(*items.columns, "product_id")
    )
    write_table(
        encoded.filter(F.col("product_id").isNull()),
        scratch_folder(spark),
        view="unknown_request_items",
    )
    return encoded


def answer_reco_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer recommendation calls from the stored model, without seen products and the caller's current items."""
    calls = read_table(spark, data_dir, "reco_requests")
    model = read_stored_model(spark, data_dir)
    write_table(
        requests.find_unknown_items(calls, model.products),
        scratch_folder(spark),
        view="unknown_request_items",
    )
    answers = requests.answer_reco(
        calls, model, materialize(_read_request_user_interactions(calls, data_dir))
    )
    return write_table(
        answers.select(
            "request_id", response_status("unknown_user"), *_product_list_columns()
        ),
        scratch_folder(spark),
    )


def answer_reco_requests_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer recommendation calls after skipping as many top products as the user has seen."""
    calls = read_table(spark, data_dir, "reco_requests")
    model = read_stored_model(spark, data_dir)
    seen = materialize(_read_request_user_interactions(calls, data_dir))
    return requests.answer_reco(calls, model, seen, positional=True).select(
        "request_id", *_product_list_columns()
    )


def answer_cold_start_requests(
    spark: SparkSession, data_dir: str, support: float = LONG_TAIL_PAIR_SUPPORT
) -> DataFrame:
    """Answer users the model does not know, from products like their current items and then popular ones."""
    known_users = read_table(spark, data_dir, "user_vectors")
    calls = read_table(spark, data_dir, "reco_requests").join(
        known_users, "user_id", "left_anti"
    )
    viewed = read_interactions(spark, data_dir)
    answers = requests.answer_cold_start(calls, viewed, frequent_pairs(viewed, support))
    return answers.withColumn("products", comma_join("products"))


def answer_similar_requests(
    spark: SparkSession, data_dir: str, support: float = LONG_TAIL_PAIR_SUPPORT
) -> DataFrame:
    """Answer similar-product calls from the co-view lists."""
    viewed = read_interactions(spark, data_dir)
    lists = fill_missing_lists(
        similar_lists(frequent_pairs(viewed, support), DEFAULTS.max_sims), viewed
    )
    answers = requests.answer_similar(
        read_table(spark, data_dir, "similar_requests"), lists
    )
    columns = (
        "request_id",
        response_status("unknown_product"),
        comma_join("sims").alias("sims"),
    )
    return write_table(answers.select(*columns), scratch_folder(spark))
