"""Test the byte-level CNN quality classifier: gradients, full-text coverage and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aislewise.llm import queries
from aislewise.llm.buffers import flatten_bytes
from aislewise.llm.byte_cnn import FILTER_WIDTH, ByteCnn, chunk_texts
from aislewise.llm.quality import (
    filter_by_quality,
    sample_examples,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    preserves_conflicting_columns,
    make_documents,
    get_executed_plan,
    generate_text,
)
from tests.support import get_recorded_data_dir

LABEL_SCHEMA = "doc_id BIGINT, label INT"


def chunked(texts):
    return chunk_texts(*flatten_bytes(pa.array(texts)))


def make_clean_and_corrupted_docs(seed, n):
    """Generate clean texts for odd document IDs and synthetically corrupted texts for even IDs."""
    rng = random.Random(seed)
    return [
        generate_text(rng, rng.randint(10, 200)).replace(
            " ", " " if doc_id % 2 else "$$ "
        )
        for doc_id in range(n)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(60)),
        (None, 1),
        (3, None),
        (5, 1),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, make_clean_and_corrupted_docs(0, 60)), "label", "draw"
    )
    return train_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), n_steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn.untrained(dtype=np.float64)
    network.output += rng.normal(size=network.output.shape) / 4
    batch = chunked([rng.bytes(n) for n in (0, 30, 700)])
    labels = np.array([0.0, 1.0, 1.0])

    def compute_loss():
        scores = network.score(*batch)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log1p(-scores))

    gradients = network.gradients(*batch, labels)
    for name, weights in vars(network).items():
        delta = 1e-8 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (getattr(gradients, name) * delta).sum(), rel=1e-3
        ), name
        weights -= delta


@pytest.mark.parametrize("size", [5, 255, 256, 257, 496, 497, 3000])
def test_chunks_cover_every_convolution_window(size):
    def get_windows(values):
        return {
            tuple(values[start : start + FILTER_WIDTH])
            for start in range(len(values) - FILTER_WIDTH + 1)
        }

    text = random.Random(size).randbytes(size)
    chunks, _ = chunked([text])
    assert get_windows(text) <= set().union(*map(get_windows, chunks.tolist()))


def test_held_out_accuracy_on_recorded_documents(spark, tmp_path):
    """Invert the held-out labels in the query's input so that label leakage would lower the accuracy."""
    labels_df = queries.read_corpus_table(spark, get_recorded_data_dir(), "labels")
    inverted_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", inverted_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{get_recorded_data_dir()}/documents.parquet"
    )

    rows = queries.quality_scores(spark, str(tmp_path)).collect()
    true_labels = {row[0]: row[1] for row in labels_df.collect()}
    assert (
        len(rows)
        == queries.read_corpus_table(
            spark, get_recorded_data_dir(), "documents"
        ).count()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(spark, make_clean_and_corrupted_docs(1, 40)), "score"
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.filter("doc_id % 2 = 1").collect()
    )
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_corruption_at_end_of_long_text_lowers_score(model):
    text = generate_text(random.Random(4), 50_000)
    clean_score, corrupted_score = model.score(*chunked([text, text + "x$$ " * 100]))
    assert corrupted_score < clean_score


def test_scores_edge_case_documents(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 600_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    scored_df = score_quality(
        with_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score"
        ),
        model,
    )
    expected = model.score(*chunked([text or "" for _, text in rows]))
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected.tolist(), abs=1e-5
    )
    assert preserves_conflicting_columns(scored_df)


def test_sampling_respects_limits_without_truncating_texts(spark):
    texts = [f"{n:03}" * 10 for n in range(200)] + ["x" * 5000] * 200
    labels_df = spark.createDataFrame([(n, 1) for n in range(400)], LABEL_SCHEMA)
    assert (
        sample_examples(make_documents(spark, texts), labels_df, 50, 1 << 20).count()
        == 50
    )
    assert [
        len(row.text)
        for row in sample_examples(
            make_documents(spark, texts), labels_df, 50, 300
        ).collect()
    ] == [30] * 10


def test_handles_empty_documents_and_labels(spark):
    untrained_model = train_quality_model(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        score_quality(make_documents(spark, ["any"]), untrained_model).first().score
        == 0.5
    )
    assert score_quality(make_documents(spark, []), untrained_model).collect() == []
