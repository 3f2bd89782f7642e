"""Boilerplate removal: drops lines that appear on many distinct sites. Uses only DataFrame functions.

Each task builds a HyperLogLog sketch of the sites per line hash, and the aggregation merges the sketches, so
a line on a million sites costs a few kilobytes per task. Sites are counted exactly only when the estimate is
too close to the threshold. Texts are shuffled once, to join them with the line numbers to remove.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.documents import ROW_KEY, row_key, with_row_struct
from aislewise.llm.expressions import let
from aislewise.operators.joins import semi_join, skew_join
from aislewise.runtime.scratch import materialize

MIN_SITES = 5

# A sketch has up to m = 2 ** SKETCH_BITS registers and a relative standard error of 1.04 / sqrt(m).
SKETCH_BITS = 12
_STANDARD_ERRORS = 6


def _lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def hash_lines(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return ``(ROW_KEY, doc_id, site_hash, line_no, line_hash)`` for each non-blank line.

    Leading and trailing spaces, tabs and carriage returns are ignored. A null site gives a null ``site_hash``.
    """
    site_hash = F.when(F.isnotnull(site), F.xxhash64(site)).alias("site_hash")
    hashes = F.transform(_lines("text"), lambda line: F.xxhash64(_strip_line(line)))
    lines = docs.select(*row_key(), "doc_id", site_hash, hashes.alias("hashes"))
    lines = lines.select(
        "*", F.posexplode_outer("hashes").alias("line_no", "line_hash")
    ).drop("hashes")
    return lines.filter(F.col("line_hash") != F.xxhash64(F.lit("")))


def _strip_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``(line_hash, first_id, n_sites, counted)`` for lines that appear on at least ``min_sites`` sites.

    ``n_sites`` is exact if ``counted`` is true; otherwise it is an estimate over six standard errors above the
    threshold. ``first_id`` is the smallest ``doc_id`` containing the line. ``lines`` comes from :func:`hash_lines`.
    """
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site_hash", sketch_bits))
    approx_counts = lines.groupBy("line_hash").agg(
        F.min("doc_id").alias("first_id"), estimate.alias("n_sites")
    )
    approx_counts = materialize(
        approx_counts.filter(F.col("n_sites") >= min_sites - margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + margin

    borderline = semi_join(
        lines, approx_counts.filter(~is_above_margin), ["line_hash"]
    ).groupBy("line_hash")
    exact_counts = borderline.agg(
        F.min("doc_id").alias("first_id"),
        F.count_distinct("site_hash").alias("n_sites"),
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "counted", F.lit(True)
    )
    return (
        approx_counts.filter(is_above_margin)
        .withColumn("counted", F.lit(False))
        .unionByName(confirmed)
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    count_as: str | None = "n_removed",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from each ``text``, counting them in column ``count_as``.

    If ``keep_first`` is true, each line is kept in the document with the smallest id that contains it, so that
    an article syndicated across many sites is not lost entirely.

    All rows are preserved, including duplicates and rows with a null id. So are their other columns, except that
    an existing ``count_as`` column is overwritten. Blank lines are kept, null text stays null, and text with only
    boilerplate becomes empty. Documents with a null site are cleaned but do not contribute to site counts.
    """
    lines = materialize(hash_lines(docs, site))
    boilerplate = materialize(
        find_boilerplate_lines(lines, min_sites, sketch_bits).select(
            "line_hash", "first_id"
        )
    )
    lines_to_remove = skew_join(lines, boilerplate, ["line_hash"])
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            ~F.col("doc_id").eqNullSafe(F.col("first_id"))
        )
    removals = lines_to_remove.groupBy(*ROW_KEY).agg(
        F.collect_set("line_no").alias("removed")
    )

    joined = skew_join(
        with_row_struct(docs), removals.hint("shuffle_hash"), ROW_KEY, "left"
    )
    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        _without_lines("row.text", "removed")
    )
    row = F.col("row").withField("text", text)
    if count_as:
        row = row.withField(count_as, F.zeroifnull(F.array_size("removed")))
    return joined.select(row.alias("row")).select("row.*")


def _without_lines(text: str, line_numbers: str) -> Column:
    def filter_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.transform(keep_indices, lambda i: lines[i])

    return F.array_join(let(_lines(text), filter_lines), "\n")
