"""Tests for streaming jobs with mid-batch failures and out-of-order input files."""

import threading

import pytest
from pyspark.errors import StreamingQueryException

from aislewise.operators.factorization import FactorModel
from aislewise.plans.rebuilds import SimilarListVersions
from aislewise.runtime.filesystem import FileSystem
from aislewise.settings import FactorSettings
from aislewise.sources.inbox import BATCH_BYTES_OPTION, Inbox
from aislewise.sources.shop import (
    EVENTS_SCHEMA,
    REBUILD_REQUESTS_SCHEMA,
    RECO_REQUESTS_SCHEMA,
    SIMILAR_REQUESTS_SCHEMA,
)
from aislewise.sources.tables import TableStore
from aislewise.sources.warehouse import Warehouse
from aislewise.streaming import interactions, loading, serving
from tests.support import (
    Stop,
    assert_same_rows,
    day_to_datetime,
    deliver,
    make_log_line,
    make_vectors_df,
)


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "in").mkdir()
    return Inbox(spark, str(tmp_path / "in"))


@pytest.fixture
def stored(spark):
    views = [
        ("k1", "1", "a", None, day_to_datetime(0)),
        ("k2", "1", "b", None, day_to_datetime(4)),
        ("k3", "2", "a", None, day_to_datetime(0)),
    ]
    return spark.createDataFrame(views, EVENTS_SCHEMA)


@pytest.fixture
def stop_and_resume(monkeypatch):
    """Fail a streaming query right after its first write, then restart it to replay the batch."""
    original_append = TableStore.append

    def append_then_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise Stop

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(TableStore, "append", append_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_stale_record_does_not_overwrite_newer_record(
    spark, inbox, tmp_path, stop_and_resume
):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))

    def start_query():
        return loading.start_view_upserts(inbox, warehouse, str(tmp_path / "progress"))

    deliver(
        tmp_path / "in" / "new.csv",
        ["k,1,first,c", "k,1,corrected,c", "broken"],
        day_to_datetime(30),
    )
    stop_and_resume(start_query)
    deliver(
        tmp_path / "in" / "old.csv",
        ["k,1,outdated,c", "late,2,b,c"],
        day_to_datetime(1),
    )
    start_query().awaitTermination()
    assert_same_rows(
        warehouse.events("view").read().select("row_key", "p_id"),
        [("k", "corrected"), ("late", "b")],
    )
    assert_same_rows(warehouse.quarantine.read().select("line"), [("broken",)])


@pytest.mark.parametrize("n_moved", [1, 2])
def test_archive_failure_loses_no_files_or_events(
    spark, inbox, tmp_path, monkeypatch, n_moved
):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    original_move = FileSystem.move

    def run_ingest():
        loading.start_log_ingest(
            inbox, warehouse, f"{tmp_path}/progress", f"{tmp_path}/archive"
        ).awaitTermination()

    def fail_during_log_move(fs, source, target):
        if not source.endswith("2.tsv") or n_moved == 2:
            original_move(fs, source, target)
        if source.endswith(".tsv"):
            raise Stop

    for user in (1, 2):
        deliver(
            tmp_path / "in" / f"{user}.tsv",
            [make_log_line(user, "a")],
            day_to_datetime(user),
        )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(FileSystem, "move", fail_during_log_move)
        run_ingest()
    assert len(inbox.waiting().files) == 2 - n_moved
    run_ingest()
    assert (inbox.waiting().files, len(list(tmp_path.glob("archive/*.tsv")))) == ([], 2)
    assert_same_rows(warehouse.events("view").read().select("u_id"), [("1",), ("2",)])


def test_user_counts_and_interaction_feed_are_idempotent_on_batch_replay(
    spark, inbox, stored, tmp_path, stop_and_resume
):
    live_counts = interactions.LiveUserCounts(spark, str(tmp_path / "live"))
    live_counts.start(inbox, stored).awaitTermination()
    lines = [
        make_log_line("01", "a"),
        make_log_line(2, "b"),
        make_log_line(2, "b", time=2),
        make_log_line(3, "c"),
        make_log_line("x", "c"),
    ]
    deliver(tmp_path / "in" / "1.tsv", lines, day_to_datetime(5))
    stop_and_resume(lambda: live_counts.start(inbox, stored))
    assert_same_rows(live_counts.new_interactions(), [(2, "b"), (3, "c")])
    assert_same_rows(live_counts.counts(), [(1, 2, 0), (2, 2, 1), (3, 1, 1)])


def test_pairs_are_counted_once_and_dropped_below_support_threshold(
    spark, inbox, stored, tmp_path, stop_and_resume
):
    live_similar = interactions.LiveSimilarProducts(
        spark, str(tmp_path / "live"), support=0.2
    )
    live_similar.start(inbox, stored).awaitTermination()
    assert_same_rows(
        spark.table(live_similar.VIEW_NAME), [("a", 1, "b", 1), ("b", 1, "a", 1)]
    )
    deliver(
        tmp_path / "in" / "1.tsv",
        [make_log_line(2, "c"), make_log_line(3, "a"), make_log_line(3, "c")],
        day_to_datetime(5),
    )
    stop_and_resume(lambda: live_similar.start(inbox, stored))
    assert_same_rows(
        spark.table(live_similar.VIEW_NAME), [("a", 1, "c", 2), ("c", 1, "a", 2)]
    )


def test_single_event_batch_reranks_only_affected_products(
    spark, inbox, stored, tmp_path
):
    unrelated_views_df = spark.createDataFrame(
        [(product, "9", product, None, day_to_datetime(0)) for product in "xyz"],
        EVENTS_SCHEMA,
    )
    live_similar = interactions.LiveSimilarProducts(
        spark, str(tmp_path / "live"), support=0
    )
    deliver(tmp_path / "in" / "1.tsv", [make_log_line(2, "c")], day_to_datetime(5))
    live_similar.start(inbox, stored.union(unrelated_views_df)).awaitTermination()
    rewritten_df = live_similar.lists.store.read(
        "rows", live_similar.lists.store.commits()[-1:]
    )
    assert_same_rows(
        rewritten_df.select("product", "entries.sim"), [("a", ["b", "c"]), ("c", ["a"])]
    )
    assert live_similar.similar_products().count() == 10


def test_deduplication_state_expires_after_two_days(spark, inbox, tmp_path):
    output_dir = str(tmp_path / "distinct")
    for day, products in ((0, "aab"), (1.9, "ac"), (10, "d")):
        deliver(
            tmp_path / "in" / f"{day}.tsv",
            [make_log_line(1, product) for product in products],
            day_to_datetime(day),
        )
        loading.start_deduplication(inbox, output_dir).awaitTermination()
    assert_same_rows(
        loading.read_deduplicated_events(spark, output_dir).select("p_id"),
        [(product,) for product in "abcd"],
    )
    assert_same_rows(
        loading.DeduplicatedEventStore(spark, output_dir).remembered().select("p_id"),
        [("d",)],
    )


def test_new_event_in_late_file_is_emitted_exactly_once(
    spark, inbox, tmp_path, stop_and_resume
):
    output_dir = str(tmp_path / "distinct")
    for day, products in ((10, "a"), (13, "ab"), (7, "cc"), (7.5, "c")):
        deliver(
            tmp_path / "in" / f"{day}.tsv",
            [make_log_line(1, product) for product in products],
            day_to_datetime(day),
        )
        stop_and_resume(lambda: loading.start_deduplication(inbox, output_dir))
    assert_same_rows(
        loading.read_deduplicated_events(spark, output_dir).select("p_id"),
        [(product,) for product in "abc"],
    )


def test_backlog_is_fully_processed_across_micro_batches(spark, tmp_path):
    session = spark.newSession()
    output_dir = str(tmp_path / "distinct")
    session.conf.set(BATCH_BYTES_OPTION, "100")
    for user in range(3):
        deliver(
            tmp_path / "in" / f"{user}.tsv",
            [make_log_line(user, "a")],
            day_to_datetime(user),
        )
    loading.start_deduplication(
        Inbox(session, str(tmp_path / "in")), output_dir
    ).awaitTermination()
    assert (
        len(loading.DeduplicatedEventStore(spark, output_dir).commits())
        == loading.read_deduplicated_events(spark, output_dir).count()
        == 3
    )


def test_request_is_served_exactly_once_as_of_request_time(
    spark, stored, tmp_path, stop_and_resume
):
    product_vectors_df = make_vectors_df(
        spark, "product", {"a": [3.0], "b": [2.0], "c": [1.0]}
    )
    model = FactorModel(
        make_vectors_df(spark, "user_id", {1: [1.0]}), product_vectors_df
    )
    answer_log = serving.AnswerLog(spark, str(tmp_path))

    def append_requests(*days):
        requests = [(day, day_to_datetime(day), 1, 1, None) for day in days]
        spark.createDataFrame(requests, RECO_REQUESTS_SCHEMA).write.mode(
            "append"
        ).parquet(f"{tmp_path}/calls")

    def start_query():
        return serving.start_reco_answers(
            f"{tmp_path}/calls", model, lambda: stored, answer_log
        )

    append_requests(4, 4)
    stop_and_resume(start_query)
    append_requests(3, 4, 5)
    start_query().awaitTermination()
    assert_same_rows(
        answer_log.read().select("request_id", "products"),
        [(3, ["b"]), (4, ["c"]), (5, ["c"])],
    )


def test_similar_product_request_is_deferred_until_its_version_is_built(
    spark, stored, tmp_path
):
    rebuilds_df = spark.createDataFrame(
        [(10, day_to_datetime(1), None, None), (20, day_to_datetime(4), None, None)],
        REBUILD_REQUESTS_SCHEMA,
    )
    rebuilds_df.write.parquet(f"{tmp_path}/rebuilds")
    spark.createDataFrame(
        [(1, day_to_datetime(2), "a"), (2, day_to_datetime(5), "a")],
        SIMILAR_REQUESTS_SCHEMA,
    ).write.parquet(f"{tmp_path}/calls")
    versions = SimilarListVersions(spark, f"{tmp_path}/lists")
    answer_log = serving.AnswerLog(spark, f"{tmp_path}/serving")
    expected = [(1, 10, True, []), (2, 20, True, ["b"])]
    for n_built in (1, 2):
        versions.rebuild(rebuilds_df.filter(f"request_id <= {10 * n_built}"), stored)
        serving.start_similar_answers(
            f"{tmp_path}/calls", f"{tmp_path}/rebuilds", versions, answer_log
        ).awaitTermination()
        assert_same_rows(answer_log.read(), expected[:n_built])


def test_previous_model_serves_requests_during_retraining(
    spark, stored, tmp_path, monkeypatch
):
    models = serving.ModelVersions(
        spark, f"{tmp_path}/models", FactorSettings(n_factors=2, n_iterations=1)
    )
    answer_log = serving.AnswerLog(spark, f"{tmp_path}/serving")
    original_fit = serving.fit
    training_started = threading.Event()
    resume_training = threading.Event()

    def blocking_fit(*args):
        training_started.set()
        assert resume_training.wait(120)
        return original_fit(*args)

    def serve_request(request_id):
        requests_df = spark.createDataFrame(
            [(request_id, day_to_datetime(6), 2, 3, None)], RECO_REQUESTS_SCHEMA
        )
        requests_df.write.mode("append").parquet(f"{tmp_path}/calls")
        serving.start_versioned_reco_answers(
            f"{tmp_path}/calls", models, answer_log
        ).awaitTermination()

    models.rebuild(
        spark.createDataFrame(
            [(10, day_to_datetime(1), None, None)], REBUILD_REQUESTS_SCHEMA
        ),
        stored,
    )
    spark.createDataFrame(
        [(20, day_to_datetime(5), None, None)], REBUILD_REQUESTS_SCHEMA
    ).write.parquet(f"{tmp_path}/rebuilds")
    monkeypatch.setattr(serving, "fit", blocking_fit)
    rebuild_query = serving.start_rebuilds(
        f"{tmp_path}/rebuilds", models, stored, f"{tmp_path}/progress"
    )
    assert training_started.wait(120)
    serve_request(1)
    resume_training.set()
    rebuild_query.awaitTermination()
    serve_request(2)
    assert_same_rows(answer_log.read(), [(1, 10, True, []), (2, 20, True, ["b"])])
