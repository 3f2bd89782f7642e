"""Operator tests on five users and a few products, with hand-calculated expected results."""

import pytest
from pyspark.sql import functions as F

from aislewise.operators import events, patterns, recommendations, requests, similarity
from aislewise.operators.dictionary import MAX_PRODUCT_ID, assign_product_ids
from aislewise.operators.factorization import FactorModel
from aislewise.operators.interactions import (
    products_per_user,
    rejected_events,
    valid_events,
    without_heavy_users,
)
from aislewise.operators.pairs import frequent_pairs
from aislewise.sources.shop import RECO_REQUESTS_SCHEMA
from tests.support import (
    CART_EVENT_NAME,
    VIEW_NAME,
    assert_same_rows,
    day_to_datetime,
    make_interactions_df,
    make_log_line,
    make_vectors_df,
)

BASKETS = {1: "ab", 2: "abc", 3: "a", 4: "b", 5: "ac"}


@pytest.fixture
def seen(spark):
    return make_interactions_df(spark, BASKETS)


@pytest.fixture
def model(spark):
    scores = {"c": [0.9], "a": [0.8], "b": [0.7], "d": [0.6], "e": [0.5]}
    return FactorModel(
        make_vectors_df(spark, "user_id", {1: [1.0]}),
        make_vectors_df(spark, "product", scores),
    )


def test_events_are_parsed_from_log_lines_by_field_position(spark):
    lines = [
        ",".join([VIEW_NAME, *(f"f{i}" for i in range(2, 18))]),
        make_log_line(4, "p", referrer=CART_EVENT_NAME),
        make_log_line(5, "p", name=VIEW_NAME.lower()),
        f"{VIEW_NAME},b,c",
    ]
    parsed_df = events.parse_log(
        spark.createDataFrame([(line,) for line in lines], "line STRING")
    )
    assert_same_rows(
        events.extract_events(parsed_df).select(
            "event_type", "row_key", "u_id", "p_id"
        ),
        [
            ("view", "f3_f5_f9_f15", "f5", "f9"),
            ("view", "1_4_p_ctx", "4", "p"),
            ("addtocart", "1_4_p_ctx", "4", "p"),
        ],
    )
    assert_same_rows(events.short_lines(parsed_df).select("line"), [(lines[-1],)])


def test_every_event_is_either_valid_or_rejected(spark):
    valid = {"7": 7, "007": 7, "+7": 7, "-2147483648": -(2**31)}
    rejected = {
        "": "no_user",
        "2147483648": "user_out_of_range",
        "9" * 40: "user_out_of_range",
    }
    rejected |= dict.fromkeys([" 7", "7 ", "7.0", "x", "٧"], "user_not_integer")
    event_rows = [(user, user, "p") for user in (*valid, *rejected)] + [
        ("blank", "x", ""),
        ("nulls", None, None),
    ]
    events_df = spark.createDataFrame(
        event_rows, "row_key STRING, u_id STRING, p_id STRING"
    )
    assert_same_rows(
        valid_events(events_df).select("row_key", "user_id"), valid.items()
    )
    expected = rejected | {"blank": "no_product", "nulls": "no_product"}
    assert_same_rows(
        rejected_events(events_df).select("row_key", "reason"), expected.items()
    )


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_counts_do_not_depend_on_partitioning(seen, n_partitions):
    assert_same_rows(
        products_per_user(seen.repartition(n_partitions)),
        [(1, 2), (2, 3), (3, 1), (4, 1), (5, 2)],
    )


def test_heavy_user_filter_keeps_users_at_limit(seen):
    assert_same_rows(
        products_per_user(without_heavy_users(seen, 2)),
        [(1, 2), (3, 1), (4, 1), (5, 2)],
    )


def test_product_id_overflow_raises(seen):
    products_df = seen.select("product").distinct()
    expected = [
        ("a", MAX_PRODUCT_ID - 2),
        ("b", MAX_PRODUCT_ID - 1),
        ("c", MAX_PRODUCT_ID),
    ]
    assert_same_rows(
        assign_product_ids(products_df, first_id=MAX_PRODUCT_ID - 2), expected
    )
    with pytest.raises(OverflowError, match="32-bit"):
        assign_product_ids(products_df, first_id=MAX_PRODUCT_ID - 1)


@pytest.mark.parametrize(
    ("support", "n", "lists"),
    [
        (0.07, 2, {"a": "bc", "b": "ac", "c": "ab"}),
        (0.07, 1, {"a": "b", "b": "a", "c": "a"}),
        (0.12, 2, {"a": "bc", "b": "a", "c": "a"}),
    ],
)
def test_similar_lists(seen, support, n, lists):
    similar_df = similarity.similar_lists(frequent_pairs(seen, support), n)
    assert_same_rows(
        similar_df, [(product, list(similar)) for product, similar in lists.items()]
    )


def test_itemsets_and_rules(seen):
    itemsets = patterns.mine_itemsets(seen, support=0.3)
    itemsets_df = itemsets.sets.select(F.array_join("items", ""), "freq")
    assert_same_rows(itemsets_df, [("a", 4), ("b", 3), ("c", 2), ("ab", 2), ("ac", 2)])
    assert_same_rows(
        patterns.derive_rules(itemsets, min_confidence=0.5).select(
            "antecedent", "consequent", "confidence", "lift"
        ),
        [
            (["b"], "a", 2 / 3, 5 / 6),
            (["a"], "b", 0.5, 5 / 6),
            (["a"], "c", 0.5, 1.25),
            (["c"], "a", 1.0, 1.25),
        ],
    )
    expected_closed = [
        (["a"], 4, False),
        (["b"], 3, False),
        (["a", "b"], 2, True),
        (["a", "c"], 2, True),
    ]
    assert_same_rows(patterns.find_closed_itemsets(itemsets), expected_closed)


def test_positional_mode_leaks_seen_product(model, seen):
    ranking_df = recommendations.rank_positionally(
        model, recommendations.build_top_n_requests(seen, 2), seen
    )
    assert_same_rows(ranking_df, [(1, 1, "b", 0.7), (1, 2, "d", 0.6)])
    assert_same_rows(recommendations.count_leaks(ranking_df, seen), [(1, 1)])


@pytest.mark.parametrize(
    ("positional", "lists"),
    [(False, ["cd", "ce", "cde", ""]), (True, ["bd", "be", "bde", ""])],
)
def test_recommendation_requests_return_expected_products(
    spark, model, seen, positional, lists
):
    request_params = [
        (1, 2, None),
        (1, 2, ["d", "d", None, "z"]),
        (1, 2**31 - 1, []),
        (1, -1, []),
        (99, 2, []),
        (None, 2, []),
    ]
    requests_df = spark.createDataFrame(
        [(i, day_to_datetime(0), *params) for i, params in enumerate(request_params)]
        * 2,
        RECO_REQUESTS_SCHEMA,
    )
    expected = [(i, True, list(products)) for i, products in enumerate(lists)] + [
        (4, False, []),
        (5, False, []),
    ]
    assert_same_rows(
        requests.answer_reco(requests_df, model, seen, positional), expected
    )
