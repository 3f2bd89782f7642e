"""Tests for text file ingestion, including recovery from a failure at each stage."""

import re

import pytest

from aislewise.operators import events
from aislewise.plans import loading
from aislewise.sources.inbox import Inbox
from aislewise.sources.warehouse import Warehouse
from tests.support import (
    CART_EVENT_NAME,
    VIEW_NAME,
    Stop,
    assert_same_rows,
    day_to_datetime,
    deliver,
    make_log_line,
    rows,
    stop,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def inbox(spark, tmp_path):
    lines = [
        make_log_line(1, "a"),
        make_log_line(1, "a"),
        make_log_line(2, "b", name=CART_EVENT_NAME),
        f"{VIEW_NAME},cut",
        "",
    ]
    deliver(tmp_path / "in" / "events.tsv", lines, day_to_datetime(1))
    deliver(
        tmp_path / "in" / "web 2" / "a+b%20.tsv",
        [make_log_line(1, "a"), make_log_line(3, "c")],
        day_to_datetime(2),
    )
    return Inbox(spark, str(tmp_path / "in"))


def read_event_rows(warehouse, event_type="view"):
    return (
        warehouse.events(event_type)
        .read()
        .select("row_key", "u_id", "p_id", "loaded_at")
    )


@pytest.mark.parametrize(
    "stage",
    [(loading, "store_log_events"), (Warehouse, "set_aside"), (Inbox, "archive")],
    ids=lambda stage: stage[1],
)
def test_restart_causes_no_data_loss_or_duplicates(
    inbox, warehouse, tmp_path, monkeypatch, stage
):
    archive_dir = tmp_path / "archive"
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(*stage, stop)
        loading.load_and_archive(inbox, warehouse, str(archive_dir))
    assert len(inbox.waiting().files) == 2

    loading.load_and_archive(inbox, warehouse, str(archive_dir))
    assert_same_rows(
        read_event_rows(warehouse),
        [
            ("1_1_a_ctx", "1", "a", day_to_datetime(2)),
            ("1_3_c_ctx", "3", "c", day_to_datetime(2)),
        ],
    )
    assert_same_rows(
        read_event_rows(warehouse, "addtocart"),
        [("1_2_b_ctx", "2", "b", day_to_datetime(1))],
    )
    assert_same_rows(
        warehouse.quarantine.read().select("reason", "line"),
        [("too_few_fields", f"{VIEW_NAME},cut")],
    )
    expected_ledger = [
        ("events.tsv", 5, 2, 1, 1, 1, 2),
        ("web 2/a+b%20.tsv", 2, 2, 0, 0, 0, 1),
    ]
    assert_same_rows(loading.build_ledger_report(warehouse), expected_ledger)
    archived = sorted(
        re.sub(r"\d{14}", "*", str(file.relative_to(archive_dir)))
        for file in archive_dir.rglob("*.tsv")
    )
    assert (archived, inbox.waiting().files) == (
        ["events.*.tsv", "web 2/a+b%20.*.tsv"],
        [],
    )


def test_file_arriving_mid_load_is_deferred_to_next_load(inbox, tmp_path):
    batch = inbox.waiting()
    deliver(tmp_path / "in" / "late.tsv", [make_log_line(4, "d")], day_to_datetime(3))
    assert batch.lines.count() == 7
    inbox.archive(batch, str(tmp_path / "archive"), "20250304000000")
    assert_same_rows(inbox.waiting().lines.select("file_name"), [("late.tsv",)])


def test_split_file_preserves_line_order_and_timestamps_in_non_utc_session(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    deliver(tmp_path / "long.csv", map(str, range(3_000)), day_to_datetime(1))
    lines_df = (
        Inbox(session, str(tmp_path))
        .waiting()
        .lines.select("line_id", "line", "delivered_at")
    )
    assert lines_df.rdd.getNumPartitions() > 5
    assert [row[1:] for row in sorted(rows(lines_df))] == [
        (str(i), day_to_datetime(1)) for i in range(3_000)
    ]


def test_extracts_are_appended_and_can_be_reloaded(spark, inbox, warehouse, tmp_path):
    events_df = events.extract_events(events.parse_log(inbox.waiting().lines))
    for _ in range(2):
        loading.append_extracts(events_df, str(tmp_path / "extracts"))
    lines_df = (
        Inbox(spark, str(tmp_path / "extracts" / "event_type=view")).waiting().lines
    )
    assert lines_df.count() == 8
    loading.upsert_load_lines(lines_df, warehouse)
    assert_same_rows(
        read_event_rows(warehouse).drop("loaded_at"),
        [("1_1_a_ctx", "1", "a"), ("1_3_c_ctx", "3", "c")],
    )


@pytest.mark.parametrize("batches", [["ab"], ["a", "b"], ["b", "a"]], ids=" then ".join)
def test_upsert_breaks_timestamp_ties_by_file_name_regardless_of_batching(
    spark, warehouse, tmp_path, batches
):
    contents = {
        "a": ["k,1,early,c"] * 20 + ["k,1,from a,c"],
        "b": ["k,2,early,c", "k,2,from b,c"],
    }
    for batch in batches:
        for name in batch:
            deliver(
                tmp_path / batch / f"{name}.csv", contents[name], day_to_datetime(1)
            )
        loading.upsert_load_lines(
            Inbox(spark, str(tmp_path / batch)).waiting().lines, warehouse
        )
    assert_same_rows(
        read_event_rows(warehouse), [("k", "2", "from b", day_to_datetime(1))]
    )


EXISTING_ROWS = [
    ("other", "9", "z", day_to_datetime(0)),
    ("newer", "9", "z", day_to_datetime(5)),
]


@pytest.mark.parametrize(
    ("load", "table", "n_invalid"),
    [
        (
            loading.upsert_load_lines,
            [("k", "2", "b", day_to_datetime(1)), *EXISTING_ROWS],
            3,
        ),
        (
            loading.merge_load_cells,
            [("k", "3", "b", day_to_datetime(1)), *EXISTING_ROWS],
            2,
        ),
        (
            loading.reload_from_lines,
            [
                ("k", "2", "b", day_to_datetime(1)),
                ("newer", "1", "a", day_to_datetime(1)),
            ],
            3,
        ),
    ],
)
def test_load_is_idempotent(spark, warehouse, tmp_path, load, table, n_invalid):
    seed_rows = [
        (*row, None) for row in [("k", "9", "z", day_to_datetime(1)), *EXISTING_ROWS]
    ]
    schema = (
        "row_key STRING, u_id STRING, p_id STRING, loaded_at TIMESTAMP_NTZ, c_id STRING"
    )
    warehouse.import_events("view", spark.createDataFrame(seed_rows, schema))
    deliver(
        tmp_path / "loads" / "a.csv",
        ["k,1,a,c", "k,2,b,c", "k,3", "newer,1,a,c", ",1,a,c", "k,4,d,c,"],
        day_to_datetime(1),
    )
    for _ in range(2):
        load(Inbox(spark, str(tmp_path / "loads")).waiting().lines, warehouse)
        assert_same_rows(read_event_rows(warehouse), table)
        assert warehouse.quarantine.read().count() == n_invalid
