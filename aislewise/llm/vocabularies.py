"""Vocabulary file lookup and the storage format for token ids.

A text's token ids are packed into one binary value of little-endian unsigned 32-bit integers, which a trainer
can memory-map and Spark can slice, concatenate and hash without decoding individual ids.
"""

import os

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from aislewise.runtime.filesystem import FileSystem

ID_TYPE = "<u4"
ID_BYTES = 4


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the URI of a file in the local ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return f"file://{os.path.abspath(os.path.join(tokenizer_dir, file_name))}"


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file from any Hadoop file system. Executors do not need access to the file."""
    return FileSystem(spark, path).read_text(path)


def count_ids(token_ids: Column | str) -> Column:
    return (F.octet_length(token_ids) / ID_BYTES).cast("long")
