"""Small test datasets. All texts, names, numbers and addresses in this directory are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id_hash",
    "text_hash",
    "key_hash",
    "group",
    "content",
    "lane",
    "removed",
    "features",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "x",
    "it's  we'll   don't 'tis ''s\n\nNext\tline \n indented\n",
    "naïve café ÉTÉ \u00a0 no-break\u2003em \u3000wide \u0085next \x1cfile \x00nul",
    "日本語の文章、句読点。😀👍🏽 emoji",
    "<|endoftext|> stays text<|endoftext|>",
    "3.14159,2,71828 1e-9 a1b2 ²½ (x)=>{y}",
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS`` and ``extra_columns``, set to that name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return all(
        row[name] == name for row in df.collect() for name in CONFLICTING_COLUMNS
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "ond", "ix", "pe"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
