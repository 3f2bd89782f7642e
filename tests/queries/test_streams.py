"""Tests for streaming queries whose expected results cannot be expressed in SQL."""

import math
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from aislewise.queries import streams
from aislewise.streaming.serving import ModelVersions
from tests import brute_force
from tests.support import (
    assert_same_rows,
    rows,
    read_output_lines,
    collect_model_vectors,
)


def read_view_events(shop):
    return [
        event
        for event in brute_force.parse_log_events(shop.table("event_log"))
        if event["event_type"] == "view"
    ]


@pytest.mark.parametrize("query", [streams.stream_dedupe_recent])
def test_deduplicates_within_48_hours_without_losing_events(query, result, shop):
    key_columns = result.column_names[:-1]
    load_times_by_key = defaultdict(list)
    for event in brute_force.parse_log_events(shop.table("event_log")):
        load_times_by_key[tuple(event[name] for name in key_columns)].append(
            event["loaded_at"]
        )
    assert_same_rows(result.select(key_columns), load_times_by_key)
    for *event, n_emitted in rows(result):
        load_times = load_times_by_key[tuple(event)]
        assert (
            1
            <= n_emitted
            <= 1
            + sum(time - min(load_times) >= timedelta(hours=48) for time in load_times)
        )


@pytest.mark.parametrize("query", [streams.stream_refresh_recommendations])
def test_refreshed_recommendations_use_full_view_history_of_users_in_log(
    query, result, shop
):
    log_baskets = brute_force.build_baskets(read_view_events(shop))
    baskets = {
        user: basket | shop.baskets.get(user, set())
        for user, basket in log_baskets.items()
    }
    product_index = brute_force.BruteForceIndex(shop.product_vectors)
    expected = [
        (user, rank, product, score)
        for user, vector in brute_force.solve(baskets, shop.product_vectors).items()
        for rank, (product, score) in enumerate(
            product_index.best(vector, 3, baskets[user]).items(), 1
        )
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", [streams.stream_serve_while_retraining])
def test_each_request_is_served_only_from_active_model_version(
    spark, query, result, shop, output
):
    store = ModelVersions(spark, f"{output}/models")
    saved_models = {None: ({}, brute_force.BruteForceIndex({}))}
    for rebuild, version in store.finished().items():
        user_vectors, product_vectors = collect_model_vectors(store.load(version))
        saved_models[rebuild.request_id] = user_vectors, brute_force.BruteForceIndex(
            product_vectors
        )
    rebuilds = brute_force.get_valid_rebuilds(shop.table("rebuild_requests"))
    requests = shop.calls("reco_requests")
    views = shop.table("product_views") + read_view_events(shop)
    views.sort(key=lambda view: (view["loaded_at"], view.get("line_id", -1)))
    snapshots = {None: ({}, set())}
    for rebuild_time, rebuild_id, _, _ in rebuilds:
        latest_views = {
            view["row_key"]: view for view in views if view["loaded_at"] <= rebuild_time
        }
        baskets = brute_force.build_baskets(latest_views.values())
        snapshots[rebuild_id] = baskets, set(brute_force.count_product_users(baskets))

    assert sorted(result["request_id"].to_pylist()) == sorted(requests)
    for request_id, rebuild_id, status, products in rows(result):
        request, (baskets, catalogue) = requests[request_id], snapshots[rebuild_id]
        prior_rebuild_ids = [
            prior_id
            for rebuild_time, prior_id, _, _ in rebuilds
            if rebuild_time <= request["requested_at"]
        ]
        assert rebuild_id == (prior_rebuild_ids[-1] if prior_rebuild_ids else None)
        assert status == (
            "no_model"
            if not prior_rebuild_ids
            else "ok" if request["user_id"] in baskets else "unknown_user"
        )
        recommended, (user_vectors, product_index) = (
            products.split(",") if products else []
        ), saved_models[rebuild_id]
        assert brute_force.is_complete_answer(recommended, request, baskets, catalogue)
        assert product_index.is_best_answer(recommended, request, baskets, user_vectors)


@pytest.mark.parametrize("query", [streams.stream_rebuild_job])
def test_retains_pairs_for_every_rebuild_and_other_outputs_for_latest(
    query, result, shop, output
):
    expected, baskets, rebuild_id = [], {}, None
    for rebuild_time, rebuild_id, _, support in brute_force.get_valid_rebuilds(
        shop.table("rebuild_requests")
    ):
        baskets = brute_force.build_baskets(
            view
            for view in shop.table("product_views")
            if view["loaded_at"] <= rebuild_time
        )
        threshold = support * brute_force.count_product_users(baskets).total()
        pairs = {
            ",".join(pair): n
            for pair, n in brute_force.pair_counts(baskets).items()
            if n > threshold
        }
        expected += [(rebuild_id, "pair", line, float(n)) for line, n in pairs.items()]
        assert sorted(
            read_output_lines(
                Path(output, f"similars-en-{rebuild_time:%Y%m%d%H%M%S}-{rebuild_id}")
            )
        ) == sorted(pairs)

    catalogue = set(brute_force.count_product_users(baskets))
    itemsets = brute_force.find_frequent_itemsets(
        baskets, math.ceil(0.4 * len(baskets))
    )
    latest_rows = [
        ("reco", str(user), min(3, len(catalogue) - len(basket)))
        for user, basket in baskets.items()
    ]
    for items, n in itemsets.items():
        latest_rows.append(("itemset", f"[{','.join(items)}]", n))
        rules = (
            (tuple(item for item in items if item != rhs), rhs)
            for rhs in items
            if len(items) > 1
        )
        latest_rows += [
            ("rule", f"[{','.join(lhs)}] => [{rhs}]", n / itemsets[lhs])
            for lhs, rhs in rules
            if n / itemsets[lhs] >= 0.7
        ]
    expected += [
        (rebuild_id, result_set, subject, float(metric))
        for result_set, subject, metric in latest_rows
    ]
    assert_same_rows(result.drop_columns("recommended"), expected)
    for _, result_set, subject, metric, recommended in rows(result):
        assert (recommended is not None) == (result_set == "reco")
        assert (
            not recommended
            or len((set(recommended.split(",")) & catalogue) - baskets[int(subject)])
            == metric
        )
