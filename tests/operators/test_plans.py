"""Tests for the physical plan properties that the library relies on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from aislewise.operators import least_squares, requests
from aislewise.operators.factorization import FactorModel
from aislewise.operators.interactions import (
    distinct_interactions,
    transaction_pieces,
    transactions,
)
from aislewise.operators.joins import (
    bloom_semi_join,
    bloom_anti_join,
    split_by_bloom_filter,
    skew_join,
)
from aislewise.operators.least_squares import BlockLimits, UserBlocks
from aislewise.operators.matching import top_k_within_groups
from aislewise.operators.pairs import join_in_tiles
from aislewise.operators.ranking import add_row_index, top_n_per_group
from aislewise.runtime.scratch import materialize
from aislewise.sources.shop import EVENTS_SCHEMA, RECO_REQUESTS_SCHEMA
from tests.support import (
    assert_same_rows,
    day_to_datetime,
    make_interactions_df,
    rows,
    make_vectors_df,
)


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large inputs, with no automatic broadcast joins and a 20 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_distinct_interactions_prunes_columns_and_aggregates_before_single_shuffle(
    cluster, plan_of
):
    events_df = materialize(
        cluster.createDataFrame(
            [("k", "1", "p", "c", day_to_datetime(0))], EVENTS_SCHEMA
        )
    )
    plan = plan_of(distinct_interactions(events_df))
    assert "ReadSchema: struct<u_id:string,p_id:string>" in plan
    assert "PushedFilters: [IsNotNull(p_id)" in plan
    assert re.findall("HashAggregate|Exchange", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_top_n_limit_is_applied_before_shuffle(cluster, plan_of):
    plan = plan_of(
        top_n_per_group(
            cluster.range(100).selectExpr("id % 3 AS key", "id"), "key", ["id"], 3
        )
    )
    assert re.findall("WindowGroupLimit|Exchange", plan) == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]


def test_skew_join_splits_hot_key_when_joining_own_counts(cluster):
    skewed_df = cluster.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "md5(string(id)) AS load"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    with_partition_ids = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    partition_sizes = (
        with_partition_ids["task"].value_counts().field("counts").to_pylist()
    )
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 10_000


def test_bloom_filter_split_does_not_shuffle_table(cluster, plan_of):
    table_df = cluster.range(50_000)
    batch_df = cluster.range(0, 100_000, 100)
    candidates_df, unmatched_df = split_by_bloom_filter(table_df, batch_df, ["id"])
    assert re.findall(r"hashpartitioning\((\w+)", plan_of(unmatched_df)) == [
        "_groupingexpression"
    ]
    assert (candidates_df.count(), unmatched_df.count()) == (500, 49_500)


@pytest.mark.parametrize("n_words", [1, 64])
def test_saturated_bloom_filter_does_not_drop_rows(cluster, n_words):
    table_df = cluster.range(5_000)
    batch_df = cluster.range(0, 10_000, 10)
    candidate_keys, unmatched_keys = (
        [key for (key,) in rows(df)]
        for df in split_by_bloom_filter(table_df, batch_df, ["id"], n_words)
    )
    assert sorted(candidate_keys + unmatched_keys) == list(range(5_000))
    assert set(candidate_keys) > set(range(0, 5_000, 10))


def test_join_keys_match_across_integer_widths_and_nulls_never_match(cluster):
    table_df = cluster.createDataFrame(
        [(1,), (1,), (2,), (2**40,), (None,)], "id BIGINT"
    )
    batch_df = cluster.createDataFrame([(1,), (1,), (3,), (None,)], "id INT")
    assert_same_rows(bloom_semi_join(table_df, batch_df, ["id"]), [(1,), (1,)])
    assert_same_rows(bloom_anti_join(batch_df, table_df, ["id"]), [(3,), (None,)])


def test_small_catalogue_is_replicated_in_parallel_for_a_billion_users(
    cluster, plan_of
):
    cluster.conf.set("spark.sql.shuffle.partitions", "5000")
    queries_df = make_vectors_df(cluster, "query", {1: [1.0]}).withColumn(
        "depth", F.lit(3)
    )
    matches_df = top_k_within_groups(
        queries_df,
        make_vectors_df(cluster, "item", {"a": [1.0]}),
        None,
        [(10**9, 2_000)],
        deepest=3,
    )
    partitions_by_key = dict(
        re.findall(r"Exchange \S*?(tile|item|query)#\S+ (\d+)\)", plan_of(matches_df))
    )
    assert partitions_by_key.keys() == {"tile", "item"}
    assert int(partitions_by_key["tile"]) == 5000
    assert int(partitions_by_key["item"]) > 200


def test_basket_with_many_tiles_is_repartitioned_before_replication(cluster, plan_of):
    basket_df = make_interactions_df(cluster, {1: map(str, range(800))})
    joined_df = join_in_tiles(
        basket_df.toDF("user_id", "a"), basket_df.toDF("user_id", "b"), tile_side=2
    )
    assert re.findall(
        r"hashpartitioning\(user_id#\w+, ([ab])#", plan_of(joined_df)
    ) == ["a", "b"]
    assert joined_df.count() == 800**2


@pytest.mark.parametrize("n", [300, 600])
def test_request_shortlists_do_not_grow_with_crawler_history(spark, monkeypatch, n):
    codes = [f"p{i:03}" for i in range(n + 3)]
    products_df = make_vectors_df(
        spark, "product", {code: [-float(i)] for i, code in enumerate(codes)}
    )
    model = FactorModel(make_vectors_df(spark, "user_id", {1: [1.0]}), products_df)
    views = [(1, codes[i], day_to_datetime(i)) for i in range(n)]
    seen_df = spark.createDataFrame(
        views, "user_id BIGINT, product STRING, first_loaded_at TIMESTAMP_NTZ"
    )
    requests_df = spark.createDataFrame(
        [(i, day_to_datetime(i), 1, 3, None) for i in range(n)], RECO_REQUESTS_SCHEMA
    )
    original_answers = requests._answers
    captured_dfs = []
    monkeypatch.setattr(
        requests,
        "_answers",
        lambda df, best: captured_dfs.append(df) or original_answers(df, best),
    )
    expected = [(i, True, codes[i + 1 : i + 4]) for i in range(n)]
    assert_same_rows(requests.answer_reco_as_of(requests_df, model, seen_df), expected)
    assert captured_dfs[0].agg(F.max(F.size("shortlist"))).first()[0] <= 8


def test_row_index_is_global_without_single_partition_shuffle(cluster, plan_of):
    indexed_df, n_rows = add_row_index(
        cluster.range(2_000).selectExpr("string(id) AS code"), ["code"]
    )
    assert "SinglePartition" not in plan_of(indexed_df)
    assert n_rows == 2_000
    assert_same_rows(
        indexed_df,
        [(code, index) for index, code in enumerate(sorted(map(str, range(2_000))))],
    )


def test_long_transaction_is_sorted_in_chunks_and_reassembled(cluster):
    baskets = {1: ["b", "a"], 2: [str(i) for i in range(3_000)], 3: ["é"]}
    interactions_df = make_interactions_df(cluster, baskets)
    assert (
        transaction_pieces(interactions_df).agg(F.max("n_products")).first()[0] < 1_000
    )
    expected = [
        (user, ",".join(sorted(products)), len(products))
        for user, products in baskets.items()
    ]
    assert_same_rows(transactions(interactions_df), expected)


def test_als_iteration_shuffles_vectors_and_stats_but_not_interactions(
    cluster, plan_of, monkeypatch
):
    interactions_df = cluster.range(300).selectExpr(
        "id % 100 AS user_id", "id % 7 AS product_id"
    )
    blocks = UserBlocks(
        interactions_df,
        300,
        n_factors=2,
        regularization=0.01,
        limits=BlockLimits(links=100),
    )
    original_materialize = least_squares.materialize_measured
    plans = []

    def capture_plan_and_materialize(df, **metrics):
        plans.append(plan_of(df))
        return original_materialize(df, **metrics)

    with blocks.held_in_place():
        products = blocks.first_products(seed=1)
        monkeypatch.setattr(
            least_squares, "materialize_measured", capture_plan_and_materialize
        )
        blocks.iterate(products)
    stats_plan, cached_plan, vectors_plan = re.split(
        r"InMemoryTableScan|\+- Sort \[block[^\n]*\n *\+- Project", plans[0]
    )[-3:]
    assert "InMemoryRelation" in cached_plan and "Join" not in plans[0]
    assert stats_plan.count("Exchange") == vectors_plan.count("Exchange") == 1
