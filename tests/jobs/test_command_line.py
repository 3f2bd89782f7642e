"""CLI tests that run commands sequentially on plain files, as a scheduler would."""

import pytest

from aislewise import cli
from aislewise.operators.least_squares import UserBlocks
from aislewise.sources.inbox import Inbox
from aislewise.sources.models import ModelStore, ReleaseStore
from aislewise.sources.shop import SCHEMAS
from aislewise.sources.tables import read_output_table
from aislewise.sources.warehouse import Warehouse
from aislewise.streaming.interactions import (
    InteractionFeed,
    LiveRecommendations,
    LiveSimilarProducts,
    LiveUserCounts,
)
from aislewise.streaming.loading import read_deduplicated_events
from aislewise.streaming.serving import AnswerLog
from tests.brute_force import BruteForceIndex
from tests.shops import write_shop
from tests.support import (
    Stop,
    assert_same_rows,
    day_to_datetime,
    deliver,
    make_log_line,
    rows,
    stop,
    read_output_lines,
)

BASKETS = {1: "ab", 2: "abc", 3: "a", 4: "b", 5: "ac"}
VIEWS = [(user, product) for user, products in BASKETS.items() for product in products]
SMALL_MODEL = ["--n-factors", "2", "--n-iterations", "2"]


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command with each path option set to the directory of the same name under ``tmp_path``."""

    def run_command(command, path_options, *options):
        cli.main(
            [
                command,
                *(f"--{name}={tmp_path / name}" for name in path_options.split()),
                *options,
            ]
        )

    return run_command


@pytest.fixture
def calls(spark, tmp_path):
    tables = {
        "rebuild_requests": [
            (1, day_to_datetime(2), 1, 0.0),
            (2, day_to_datetime(3), -1, 0.0),
        ],
        "reco_requests": [
            (1, day_to_datetime(1), 1, 3, None),
            (2, day_to_datetime(3), 3, 3, ["b", "z"]),
            (3, day_to_datetime(3), 99, 3, None),
        ],
        "similar_requests": [
            (1, day_to_datetime(1), "a"),
            (2, day_to_datetime(3), "c"),
            (3, day_to_datetime(3), "z"),
        ],
    }
    for name, requests in tables.items():
        spark.createDataFrame(requests, SCHEMAS[name]).write.parquet(
            str(tmp_path / name.replace("_", "-"))
        )


def test_nightly_retry_writes_outputs_exactly_once(spark, run, tmp_path, monkeypatch):
    deliver(
        tmp_path / "logs" / "events.tsv",
        [make_log_line(*view) for view in [*VIEWS, ("anonymous", "a")]],
        day_to_datetime(1),
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Inbox, "archive", stop)
        run("nightly", "logs tables output archive", *SMALL_MODEL)
    run("nightly", "logs tables output archive", *SMALL_MODEL, "--database", "default")

    output_dir = tmp_path / "output"
    [pairs_export], [archived_log] = (
        output_dir.glob("similars-en-*"),
        (tmp_path / "archive").iterdir(),
    )
    assert archived_log.name == f"events.{pairs_export.name[-14:]}.tsv"
    assert sorted(read_output_lines(pairs_export)) == ["a,b", "a,c", "b,c"]
    assert read_output_lines(output_dir / "frequent-patterns") == [
        "[a] :: 4",
        "[b] :: 3",
        "[c] :: 2",
        "[a,b] :: 2",
        "[a,c] :: 2",
    ]
    assert read_output_lines(output_dir / "association-rules") == ["[c] => [a] :: 1.0"]
    assert_same_rows(
        read_output_table(spark, f"{output_dir}/rejected_rows").select("reason"),
        [("user_not_integer",)],
    )
    assert_same_rows(
        spark.table("default.user_product_counts"),
        [(user, len(basket)) for user, basket in BASKETS.items()],
    )
    assert_same_rows(
        spark.table("default.similar_lists"),
        [("a", ["b", "c"]), ("b", ["a", "c"]), ("c", ["a", "b"])],
    )

    model = ReleaseStore(spark, str(output_dir)).load()
    reference_index = BruteForceIndex(
        dict(rows(model.products.select("product", "features")))
    )
    expected = [
        f"{user},{','.join(reference_index.best(vector, 3, BASKETS[user]))}"
        for user, vector in rows(model.users.select("user_id", "features"))
    ]
    assert sorted(read_output_lines(output_dir / "recommendations")) == sorted(expected)
    assert "2," in expected

    deliver(
        tmp_path / "logs" / "morning.tsv",
        [make_log_line(3, "b"), make_log_line(5, "b")],
        day_to_datetime(2),
    )
    run("stream-recommendations", "logs tables output")
    live_recommendations = LiveRecommendations(
        spark, f"{output_dir}/live-recommendations", model.products
    )
    assert_same_rows(
        live_recommendations.recommendations().drop("score"), [(3, 1, "c")]
    )


def test_reload_and_serve(spark, run, calls, tmp_path):
    deliver(
        tmp_path / "loads" / "views.csv",
        [f"{user}{product},{user},{product},ctx" for user, product in VIEWS],
        day_to_datetime(1),
    )
    run(
        "reload-and-serve",
        "loads tables output rebuild-requests reco-requests similar-requests",
        *SMALL_MODEL,
    )
    answers_df = read_output_table(spark, f"{tmp_path}/output/answers").drop("is_known")
    reco = [["c"], ["c"], []]
    similar = [["b"], ["a"], []]
    expected = [("reco", *answer) for answer in enumerate(reco, 1)] + [
        ("similar", *answer) for answer in enumerate(similar, 1)
    ]
    assert_same_rows(answers_df, expected)
    unknown_df = read_output_table(spark, f"{tmp_path}/output/unknown_products")
    assert_same_rows(unknown_df, [("reco", 2, "z"), ("similar", 3, "z")])


def test_streaming_commands_end_to_end(spark, run, calls, tmp_path):
    deliver(
        tmp_path / "loads" / "views.csv",
        [f"{user}{product},{user},{product},ctx" for user, product in VIEWS[:5]],
        day_to_datetime(0),
    )
    deliver(
        tmp_path / "logs" / "events.tsv",
        [make_log_line(*view) for view in VIEWS[4:]],
        day_to_datetime(1),
    )
    run("stream-load", "loads tables archive")
    run("stream-counts", "logs tables output")
    run("stream-ingest", "logs tables archive")
    run("stream-rebuilds", "rebuild-requests tables output", *SMALL_MODEL)
    run("stream-reco-answers", "reco-requests output")
    run("stream-similar-answers", "similar-requests rebuild-requests output")
    assert read_output_lines(tmp_path / "output" / "association-rules") == [
        "[c] => [a] :: 1.0"
    ]

    assert [file.parent.name for file in tmp_path.rglob("events.*")] == ["archive"]
    counts_df = LiveUserCounts(spark, f"{tmp_path}/output/live-counts").counts()
    assert_same_rows(counts_df, [(1, 2, 0), (2, 3, 0), (3, 1, 1), (4, 1, 1), (5, 2, 2)])
    for log_dir, products in (("reco-calls", ["c"]), ("similar-calls", ["a"])):
        answers_df = AnswerLog(spark, f"{tmp_path}/output/{log_dir}").read()
        assert_same_rows(
            answers_df,
            [(1, None, False, []), (2, 1, True, products), (3, 1, False, [])],
        )


def test_streams_can_read_from_ingest_archive(spark, run, tmp_path):
    logs_option = f"--logs={tmp_path / 'archive'}"
    for day, views in enumerate((VIEWS[:5], VIEWS[4:])):
        deliver(
            tmp_path / "logs" / "events.tsv",
            [make_log_line(*view) for view in views],
            day_to_datetime(day),
        )
        run("ingest", "logs tables archive")
        run("stream-interactions", "tables output", logs_option)
    run("stream-dedupe", "output", logs_option)
    run(
        "stream-similar",
        "tables output",
        logs_option,
        "--max-sims=1",
        "--pair-support=0.12",
    )

    assert_same_rows(
        InteractionFeed(
            spark, f"{tmp_path}/output/live-interactions"
        ).new_interactions(),
        VIEWS[5:],
    )
    assert read_deduplicated_events(
        spark, f"{tmp_path}/output/distinct"
    ).count() == len(VIEWS)
    similar_df = LiveSimilarProducts(
        spark, f"{tmp_path}/output/live-similar"
    ).similar_products()
    assert_same_rows(similar_df, [("a", 1, "b", 2), ("b", 1, "a", 2), ("c", 1, "a", 2)])


def test_retrain_from_parquet_and_serve_in_positional_mode(spark, run, calls, tmp_path):
    views = [
        (f"{user}{product}", str(user), product, None, day_to_datetime(0))
        for user, product in VIEWS
    ]
    spark.createDataFrame(views, SCHEMAS["product_views"]).write.parquet(
        str(tmp_path / "views")
    )
    run("retrain", "views output", *SMALL_MODEL, "--positional")
    run("serve", "output reco-requests similar-requests", "--positional")

    model = ReleaseStore(spark, str(tmp_path / "output")).load()
    reference_index = BruteForceIndex(
        dict(rows(model.products.select("product", "features")))
    )
    expected_by_user = {
        user: list(reference_index.best(vector, 3))[len(BASKETS[user]) :]
        for user, vector in rows(model.users.select("user_id", "features"))
    }
    expected_lines = [
        f"{user},{','.join(products)}" for user, products in expected_by_user.items()
    ]
    assert sorted(read_output_lines(tmp_path / "output" / "recommendations")) == sorted(
        expected_lines
    )
    answer_df = read_output_table(spark, f"{tmp_path}/output/answers").filter(
        "call_type = 'reco' AND request_id = 1"
    )
    assert_same_rows(answer_df.select("products"), [(expected_by_user[1],)])


def test_missing_input_does_not_truncate_table(spark, run, tmp_path):
    with pytest.raises(FileNotFoundError, match="no views"):
        run("retrain", "tables output")
    deliver(tmp_path / "first" / "views.csv", ["k,1,a,ctx"], day_to_datetime(0))
    run("load", "tables", f"--loads={tmp_path / 'first'}")
    (tmp_path / "loads").mkdir()
    for command in (
        ("load", "loads tables", "--mode=reload"),
        ("reload-and-retrain", "loads tables output"),
    ):
        with pytest.raises(FileNotFoundError, match="no files"):
            run(*command)
    assert Warehouse(spark, str(tmp_path / "tables")).events("view").read().count() == 1


def test_runs_query_by_name(spark, run, tmp_path):
    (tmp_path / "data").mkdir()
    write_shop(
        tmp_path / "data",
        product_views=[
            ("k1", "007", "a", None, day_to_datetime(0)),
            ("k2", "7", "a", None, day_to_datetime(0)),
        ],
    )
    run("query", "data output", "interactions")
    assert_same_rows(spark.read.parquet(str(tmp_path / "output")), [(7, "a", 2)])


def test_keep_option_retains_previous_pair_exports(run, tmp_path):
    (tmp_path / "data").mkdir()
    write_shop(
        tmp_path / "data",
        product_views=[
            ("k1", "7", "a", None, day_to_datetime(0)),
            ("k2", "7", "b", None, day_to_datetime(0)),
        ],
    )
    for _ in range(2):
        run("query", "data keep", "similar_pairs_export")
    assert [
        read_output_lines(export) for export in tmp_path.glob("keep/similars-en-*")
    ] == [["a,b"]] * 2
    with pytest.raises(SystemExit):
        run("query", "data keep", "interactions")


def test_interrupted_refresh_keeps_fold_in_model_active_and_resumes(
    spark, run, tmp_path, monkeypatch
):
    inputs = {
        "views": (
            "product_views",
            [
                (f"{user}{product}", str(user), product, None, day_to_datetime(0))
                for user, product in VIEWS
            ],
        ),
        "user-vectors": ("user_vectors", [(1, [1.0, 0.0])]),
        "product-vectors": ("product_vectors", [("a", [0.5, 0.1]), ("b", [-0.2, 0.4])]),
    }
    for input_dir, (table, records) in inputs.items():
        spark.createDataFrame(records, SCHEMAS[table]).write.parquet(
            str(tmp_path / input_dir)
        )
    original_iterate = UserBlocks.iterate
    attempts = []

    def fail_on_sixth_iteration(*args):
        attempts.append(args)
        return (stop if len(attempts) == 6 else original_iterate)(*args)

    monkeypatch.setattr(UserBlocks, "iterate", fail_on_sixth_iteration)
    command = (
        "refresh-model",
        f"output {' '.join(inputs)}",
        "--n-factors=2",
        "--n-iterations=6",
    )
    store = ModelStore(spark, f"{tmp_path}/output/model")
    with pytest.raises(Stop):
        run(*command)
    assert (store.facts(store.newest())["version"], store.load().users.count()) == (
        "folded",
        5,
    )
    assert sorted(read_output_lines(tmp_path / "output/folded/recommendations")) == [
        "1,",
        "2,",
        "3,b",
        "4,a",
        "5,b",
    ]

    run(*command)
    assert [store.facts(commit)["version"] for commit in store.commits()] == [
        "folded",
        "refitted",
    ]
    assert len(attempts) == 7
    assert "1,c" in read_output_lines(tmp_path / "output/refitted/recommendations")


@pytest.mark.parametrize(
    "option",
    ["--pair-support=1.5", "--max-sims=0", "--n-factors=0", "--min-confidence=nan"],
)
def test_rejects_invalid_settings(run, option, capsys):
    with pytest.raises(SystemExit):
        run("retrain", "tables output", option)
    assert "must" in capsys.readouterr().err
