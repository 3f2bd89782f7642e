"""Five-stage pipeline that turns raw documents into packed training sequences. Part of :mod:`aislewise.llm`.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables, and
processes the full output of the previous stage. Every stage except the last returns the same columns as its input.
Stages that run Python workers apply ``ARROW_OPTIONS`` unless the session already sets an Arrow batch limit.

    python corpus_pipeline.py --data corpus --output corpus/prepared
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.jaccard_join import drop_near_duplicates
from aislewise.llm.line_dedup import remove_boilerplate
from aislewise.llm.packing import pack_documents
from aislewise.llm.pii import redact_pii
from aislewise.llm.quality import filter_by_quality
from aislewise.llm.queries import (
    END_ID,
    TOKENIZER_FILE,
    read_repartitioned_documents,
    quality_model,
)
from aislewise.llm.vocabularies import vocabulary_path
from aislewise.runtime.filesystem import FileSystem, ManagedFolder
from aislewise.runtime.scratch import scratch_folder, scratch_scope
from aislewise.runtime.session import build_session

# Cap the Arrow batch size: each batch is held off-heap twice, in the JVM and in the Python worker.
ARROW_OPTIONS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    _limit_arrow_batches(spark)
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources. All rows are kept, even if their text becomes empty.

    The first document containing such a line keeps it, so one copy of a widely syndicated article is retained.
    """
    return _recompute_n_chars(
        remove_boilerplate(docs, site="source", keep_first=True, count_as=None)
    )


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster of exact and near duplicates. Documents with no words form one cluster."""
    _limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags such as ``<EMAIL>``. All rows are kept, and null text stays null."""
    return _recompute_n_chars(redact_pii(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return each chunk's token IDs and position in a 1,024-token sequence.

    Null text is treated as an empty string.
    """
    _limit_arrow_batches(spark)
    return pack_documents(docs, vocabulary_path(TOKENIZER_FILE), END_ID)


def _limit_arrow_batches(spark: SparkSession) -> None:
    for option, value in ARROW_OPTIONS.items():
        spark.conf.set(option, spark.conf.get(option, value))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedupe_lines),
    ("jaccard_join", dedupe_documents),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result as Parquet for the next stage to read.

    If ``output_dir`` is given, results persist in its subdirectories. Stages whose output already exists
    are skipped, so rerunning the same command resumes an interrupted run.
    """
    output_dir = output_dir or scratch_folder(spark)
    fs = FileSystem(spark, output_dir)
    docs = read_repartitioned_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_path = f"{output_dir}/{name}"
        if not fs.exists(result_path):
            staging_path = ManagedFolder(spark, output_dir, prefix="_draft-").path
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.move(staging_path, result_path)
        docs = spark.read.parquet(result_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    run(build_session(ARROW_OPTIONS), args.data, args.output)


if __name__ == "__main__":
    main()
