"""Test exact deduplication against a SQL reference and under hash collisions."""

import duckdb
import pytest
from pyspark.sql import functions as F

from aislewise.llm import queries, queries_sql
from aislewise.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_bytes,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    with_conflicting_columns,
    preserves_conflicting_columns,
)
from tests.support import get_recorded_data_dir

LONG_TEXT = "long text " * 200_000
EDGE_CASE_ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a b",
            "a \t\r\n b",
            "a\x0bb",
            " a b",
            "A b",
            "a\u00a0b",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + ".",
        ]
    ),
    *[(50, "repeated row")] * 3,
    (50, "same id, other text"),
    (None, "a b"),
    (None, "no id"),
    (None, "no id"),
    *((100 + n, "a third of all rows") for n in range(15)),
]


def assert_matches_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.register(
        "documents", queries.read_corpus_table(spark, data_dir, "documents").toArrow()
    )
    assert to_multiset(queries.exact_copies(spark, data_dir)) == to_multiset(
        conn.sql(queries_sql.EXACT_COPIES).fetchall()
    )


def test_matches_sql_on_recorded_documents(spark):
    assert_matches_sql(spark, get_recorded_data_dir())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_matches_sql_on_edge_cases(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_matches_sql(spark, str(tmp_path))


def test_hash_collisions_do_not_cause_false_duplicates(spark):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA), "kept", "row_no"
    )
    marked_df = mark_exact_duplicates(
        docs_df, lambda content: (F.length(content) % 4).cast("string").cast("binary")
    )
    assert to_multiset(marked_df) == to_multiset(
        mark_exact_duplicates(docs_df, md5_bytes)
    )
    assert preserves_conflicting_columns(marked_df)


def test_keeps_one_unchanged_row_per_duplicate_group(spark):
    rows = [
        (3, "a  b"),
        (4, "a b"),
        (None, "a b"),
        (5, "c"),
        (5, "c"),
        (5, "d"),
        (7, None),
        (8, ""),
        (None, "e"),
    ]
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(3, "a  b"), (5, "c"), (5, "d"), (7, None), (None, "e")]
    )
    assert preserves_conflicting_columns(deduped_df)
