"""Predefined ``(spark, data_dir)`` queries over the Parquet tables ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.bpe import decode_ids, encode_texts
from aislewise.llm.byte_cnn import ByteCnn
from aislewise.llm.exact_dedup import mark_exact_duplicates, squeeze_spaces
from aislewise.llm.jaccard_join import join_similar
from aislewise.llm.line_dedup import remove_boilerplate
from aislewise.llm.neighbours import nearest_neighbours
from aislewise.llm.packing import pack_documents
from aislewise.llm.pii import BASE_RECOGNIZERS, detect_pii
from aislewise.llm.quality import MIN_QUALITY_SCORE, score_quality, train_quality_model
from aislewise.llm.vocabularies import count_ids, vocabulary_path
from aislewise.runtime.filesystem import FileSystem

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2

N_NEIGHBOURS = 20
QUERY_ID_STEP = 20

_SMALL_TABLE_BYTES = 16 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for CPU-heavy work, repartitioning a small table so it does not run as a single task."""
    docs = read_corpus_table(spark, data_dir, "documents")
    if (
        FileSystem(spark, data_dir).size(f"{data_dir}/documents.parquet")
        > _SMALL_TABLE_BYTES
    ):
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        read_repartitioned_documents(spark, data_dir),
        tokenizer_path,
        END_ID,
        with_tokens=False,
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in five or more sources and return each document's text and removed line count."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(docs, site="source").drop("source")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a hash of its email, IP address, card and phone spans."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detect_pii(read_repartitioned_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication after whitespace normalization."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", squeeze_spaces("text").alias("text")
    )
    marked = mark_exact_duplicates(docs.withColumn("text_sha256", F.sha2("text", 256)))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours, by inner product, of each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings,
        embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0),
        N_NEIGHBOURS,
    )


def is_held_out() -> Column:
    """Return true for the third of the documents held out as the quality model's test set."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def quality_model(spark: SparkSession, data_dir: str) -> ByteCnn:
    """Train the quality classifier on the labels that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels.filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its holdout flag."""
    scored = score_quality(
        read_repartitioned_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded bytes."""
    ranks_path = vocabulary_path(RANK_FILE, tokenizer_dir)
    encoded = encode_texts(
        read_repartitioned_documents(spark, data_dir).select("doc_id", "text"),
        ranks_path,
    )
    return decode_ids(encoded, ranks_path).select(
        "doc_id",
        count_ids("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate count (Jaccard similarity >= 0.8 on five-word shingles) and cluster."""
    return join_similar(read_corpus_table(spark, data_dir, "documents"))
