"""Test boilerplate removal against a SQL reference and worked examples."""

import duckdb
import pytest
from pyspark.sql import functions as F

from aislewise.llm import queries, queries_sql
from aislewise.llm.line_dedup import (
    hash_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    with_conflicting_columns,
    preserves_conflicting_columns,
)
from tests.support import get_recorded_data_dir

SCHEMA = "doc_id BIGINT, source STRING, text STRING"

EDGE_CASE_ROWS = [
    *((n, f"site{n}", f"menu\n\nstory {n}\n \t menu\r\nfour sites") for n in range(4)),
    (4, "", "menu"),
    (5, None, "four sites\nmenu\n"),
    *((10 + n, "hot", f"one site only\n{n}") for n in range(20)),
    *((40 + n, "odd", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(60, "twice", "menu\nrepeated row")] * 2,
    (60, "twice", "same id\nmenu"),
    (None, "nameless", "no id\nmenu"),
    (70, "long", "\n".join(f"menu\nline {n}" for n in range(50_000))),
]


def assert_matches_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.register(
        "documents", queries.read_corpus_table(spark, data_dir, "documents").toArrow()
    )
    expected = conn.sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE).fetchall()
    assert to_multiset(
        queries.texts_without_boilerplate(spark, data_dir)
    ) == to_multiset(expected)


def test_matches_sql_on_recorded_documents(spark):
    assert_matches_sql(spark, get_recorded_data_dir())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_matches_sql_on_edge_cases(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(spark, str(tmp_path))


def test_keep_first_retains_boilerplate_in_first_document(spark):
    rows = [
        (2, "a", "shared\nown"),
        (1, "b", "shared"),
        (None, "c", "shared"),
        (3, "c", None),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA), "n_removed")
    cleaned_df = remove_boilerplate(docs_df, min_sites=3, keep_first=True)
    expected = [(2, "own", 1), (1, "shared", 0), (None, "", 1), (3, None, 0)]
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_removed")) == to_multiset(
        expected
    )
    assert preserves_conflicting_columns(cleaned_df)


def test_exact_counts_correct_hll_errors_near_threshold(spark):
    """Line n appears on n sites and first occurs in document 300 - n."""
    rows = [
        (
            doc_id,
            f"site{doc_id}",
            "\n".join(f"line {n}" for n in range(300 - doc_id, 301)),
        )
        for doc_id in range(300)
    ]
    lines_df = hash_lines(spark.createDataFrame(rows, SCHEMA))
    estimated_sites = F.hll_sketch_estimate(F.hll_sketch_agg("site_hash", 7))
    comparison_df = lines_df.groupBy("line_hash").agg(
        ((estimated_sites >= 100) != (F.count("*") >= 100)).alias("wrong")
    )
    assert comparison_df.filter("wrong").count() > 0

    boilerplate_rows = find_boilerplate_lines(
        lines_df, min_sites=100, sketch_bits=7
    ).collect()
    assert sorted(300 - row.first_id for row in boilerplate_rows) == list(
        range(100, 301)
    )
    assert all(
        row.n_sites == 300 - row.first_id for row in boilerplate_rows if row.counted
    )
    assert {row.counted for row in boilerplate_rows} == {True, False}
