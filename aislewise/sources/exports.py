"""Writers and readers for the four headerless UTF-8 result files that the shop imports.

Each "file" is a folder of part files, written in parallel and meant to be read in name order.
It is written to a hidden staging path and renamed when complete, so imports never see partial output.
The previous version is archived in ``_superseded`` so that a bad run can be rolled back.
Related files are staged together in a draft folder and published once their run has succeeded.
"""

import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.lists import comma_join
from aislewise.runtime.filesystem import FileSystem

# Names and separators that the shop's import expects.
RECOMMENDATIONS = "recommendations"
PAIRS_PREFIX = "similars-en-"
ITEMSETS = "frequent-patterns"
RULES = "association-rules"
STAMP_FORMAT = "%Y%m%d%H%M%S"
METRIC_SEPARATOR = " :: "
RULE_ARROW = " => "


def format_timestamp(timestamp: datetime | None = None) -> str:
    """Format ``timestamp`` as ``yyyyMMddHHmmss``, defaulting to the current UTC time."""
    return (timestamp or datetime.now(UTC)).strftime(STAMP_FORMAT)


def unique_attempt_name(name: str) -> str:
    """Append a timestamp and a random suffix to make ``name`` unique per attempt."""
    return f"{name}.{format_timestamp()}-{uuid.uuid4().hex[:8]}"


def recommendation_line() -> Column:
    """Format ``user_id`` and ``products`` as ``user,p1,p2,p3``, or ``user,`` if there are no products."""
    return F.concat(F.col("user_id").cast("string"), F.lit(","), comma_join("products"))


def _format_itemset(items_column: str) -> Column:
    return F.concat(F.lit("["), comma_join(items_column), F.lit("]"))


def _append_metric(subject: Column, metric_column: str) -> Column:
    return F.concat(
        subject, F.lit(METRIC_SEPARATOR), F.col(metric_column).cast("string")
    )


class ResultFiles:
    """The result files in one output folder. Pair exports accumulate across runs; the others are replaced."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = FileSystem(spark, folder)

    def write_recommendations(self, recommendations: DataFrame) -> None:
        self._write(recommendations.select(recommendation_line()), RECOMMENDATIONS)

    def write_pairs(self, pairs: DataFrame, timestamp: str | None = None) -> None:
        """Write ``a,b`` lines as a new export, or replace the export with the given ``timestamp``."""
        lines = pairs.select(F.concat_ws(",", "product_a", "product_b"))
        self._write(lines, PAIRS_PREFIX + (timestamp or self.unused_stamp()))

    def write_itemsets(self, itemsets: DataFrame) -> None:
        """Write ``[a,b] :: count`` lines in ascending order of itemset size."""
        sorted_itemsets = itemsets.orderBy(F.size("items"), "items")
        self._write(
            sorted_itemsets.select(_append_metric(_format_itemset("items"), "freq")),
            ITEMSETS,
        )

    def write_rules(self, rules: DataFrame) -> None:
        """Write ``[a,b] => [c] :: confidence`` lines."""
        rule = F.concat(
            _format_itemset("antecedent"),
            F.lit(RULE_ARROW),
            _format_itemset("consequent"),
        )
        self._write(rules.select(_append_metric(rule, "confidence")), RULES)

    def draft(self, name: str) -> "ResultFiles":
        """Return a hidden staging area for one run's files."""
        return ResultFiles(self.spark, f"{self.folder}/_drafts/{name}")

    def unpublished_drafts(self) -> set[str]:
        """Return the names of drafts that still contain their pair export, which is published last."""
        return {export.split("/")[-2] for export in self.draft("*").pair_exports()}

    def publish(self, name: str, only_pairs: bool = False) -> None:
        """Move a draft's files to the output folder. Retrying after an interruption moves the remaining files."""
        draft = self.draft(name)
        replacements = (
            []
            if only_pairs
            else [
                f"{draft.folder}/{file}" for file in (RECOMMENDATIONS, ITEMSETS, RULES)
            ]
        )
        for path in filter(self._files.exists, [*replacements, *draft.pair_exports()]):
            self._move_into_place(path, path.rpartition("/")[2])

    def unused_stamp(self) -> str:
        """Return the current timestamp, incremented a second at a time until no pair export uses it."""
        timestamp = datetime.now(UTC)
        while self._files.exists(
            f"{self.folder}/{PAIRS_PREFIX}{format_timestamp(timestamp)}"
        ):
            timestamp += timedelta(seconds=1)
        return format_timestamp(timestamp)

    def pair_exports(self) -> list[str]:
        """Return the paths of all pair exports, oldest first."""
        return self._files.glob(f"{self.folder}/{PAIRS_PREFIX}*")

    def read_recommendations(self) -> DataFrame:
        """Parse the recommendation file into ``(user_id, products)`` rows."""
        fields = F.split("value", ",")
        return self.spark.read.text(f"{self.folder}/{RECOMMENDATIONS}").select(
            fields[0].cast("bigint").alias("user_id"),
            F.array_remove(F.slice(fields, 2, F.size(fields)), "").alias("products"),
        )

    def read_pairs(self) -> DataFrame:
        """Read the latest pair export as a single ``line`` column."""
        return self.spark.read.text(self.pair_exports()[-1]).toDF("line")

    def read_itemsets(self) -> DataFrame:
        """Return ``(line, subject, figure)`` for each itemset, where ``figure`` is its user count."""
        return self._read_figures(ITEMSETS)

    def read_rules(self) -> DataFrame:
        """Return ``(line, subject, figure)`` for each rule, where ``figure`` is its confidence."""
        return self._read_figures(RULES)

    def _write(self, lines: DataFrame, name: str) -> None:
        staging_path = f"{self.folder}/_drafts/{unique_attempt_name(name)}"
        lines.toDF("value").write.text(staging_path)
        self._move_into_place(staging_path, name)

    def _move_into_place(self, source: str, name: str) -> None:
        target = f"{self.folder}/{name}"
        if self._files.exists(target):
            self._files.move(
                target, f"{self.folder}/_superseded/{unique_attempt_name(name)}"
            )
        self._files.move(source, target)

    def _read_figures(self, name: str) -> DataFrame:
        metric = F.substring_index("value", METRIC_SEPARATOR, -1)
        subject_length = F.length("value") - F.length(metric) - len(METRIC_SEPARATOR)
        return self.spark.read.text(f"{self.folder}/{name}").select(
            F.col("value").alias("line"),
            F.left("value", subject_length).alias("subject"),
            metric.cast("double").alias("figure"),
        )
