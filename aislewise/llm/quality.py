"""Document quality scoring with the byte-level CNN in :mod:`aislewise.llm.byte_cnn`.

The model is trained on a bounded sample of labelled documents. It is then serialised with the tasks and scores
the full text of every document without a shuffle. The text is its only input.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm import byte_cnn
from aislewise.llm.buffers import flatten_bytes, slice_by_bytes
from aislewise.llm.byte_cnn import ByteCnn, chunk_texts
from aislewise.llm.documents import sample_by_hash
from aislewise.llm.expressions import text_or_empty
from aislewise.operators.joins import semi_join
from aislewise.runtime.scratch import materialize

MAX_EXAMPLES = 6000
MAX_EXAMPLE_BYTES = 32 << 20
TRAINING_STEPS = 500
MIN_QUALITY_SCORE = 0.5

_BATCH_BYTES = 2 << 20


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return ``(draw, text, label)`` for up to ``max_examples`` labelled documents totalling at most ``max_bytes``.

    Documents are sampled by hash. A text that exceeds the remaining byte budget is skipped, not truncated. Rows
    with a null id or label are ignored, and multiple labels for the same document are averaged.
    """
    mean_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = sample_by_hash(
        materialize(semi_join(mean_labels, docs, ["doc_id"])), "doc_id", max_examples
    )
    examples = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        examples.select(
            F.xxhash64("doc_id", "text").alias("draw"), "text", "label"
        ).distinct()
    )

    selected_keys, remaining_bytes = [], max_bytes
    for key, size in (
        examples.select("draw", F.octet_length("text"))
        .orderBy("draw")
        .limit(max_examples)
        .collect()
    ):
        if size <= remaining_bytes:
            selected_keys.append(key)
            remaining_bytes -= size
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    return examples.join(F.broadcast(keys_df), "draw", "left_semi")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    n_steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteCnn:
    """Train the quality model on a bounded sample from :func:`sample_examples`.

    ``labels`` holds ``(doc_id, label)``, where 1 means high quality. Both classes are weighted equally regardless
    of class imbalance. With no training examples, every text scores 0.5.
    """
    examples = (
        sample_examples(docs, labels, max_examples, max_bytes).toArrow().sort_by("draw")
    )
    chunks, counts = chunk_texts(*flatten_bytes(examples["text"].combine_chunks()))
    return byte_cnn.fit(chunks, counts, examples["label"].to_numpy(), n_steps, seed)


def quality_score(text: Column | str, model: ByteCnn) -> Column:
    """Return the probability that a text is high quality, using all its bytes. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.score(*chunk_texts(*flatten_bytes(texts[rows])))
            for rows in slice_by_bytes(texts, _BATCH_BYTES)
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score(text)


def score_quality(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Add or replace the ``score`` column, preserving all rows (including duplicates) and other columns."""
    return docs.withColumn("score", quality_score("text", model))


def filter_by_quality(
    docs: DataFrame, model: ByteCnn, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, with their columns unchanged."""
    return docs.filter(quality_score("text", model) >= min_score)
