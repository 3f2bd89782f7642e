"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

VIEW_NAME = "ProductDetailPageViewEvent"
CART_EVENT_NAME = "AddToCartEvent"


class Stop(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*args, **kwargs):
    raise Stop


def get_recorded_data_dir(scale_factor: str = "sf0.01") -> str:
    """Return the directory of recorded tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def day_to_datetime(day_offset: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(days=day_offset)


def make_log_line(
    user: object,
    product: str,
    time: object = 1,
    name: str = VIEW_NAME,
    referrer: str = "",
) -> str:
    """Build a synthetic tracking-log line with 17 fields."""
    return f"{name},/p,{time},s1,{user},,member,{referrer},{product},title,9.90,1,EUR,en,ctx,web,desktop"


def deliver(path: Path, lines: Iterable[str], arrival_time: datetime) -> None:
    """Write a text file and set its access and modification times to the given UTC arrival time."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    os.utime(path, (arrival_time.replace(tzinfo=UTC).timestamp(),) * 2)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in an output directory, in filename order."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def make_interactions_df(
    spark: SparkSession, baskets: Mapping[int, Iterable[str]]
) -> DataFrame:
    pairs = [
        (user, product) for user, products in baskets.items() for product in products
    ]
    users = pa.array([u for u, _ in pairs], pa.int64())
    products = pa.array([p for _, p in pairs], pa.string())
    return spark.createDataFrame(pa.table({"user_id": users, "product": products}))


def make_vectors_df(spark: SparkSession, key_col: str, vectors: Mapping) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {key_col: list(vectors), "features": [list(v) for v in vectors.values()]}
        )
    )


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_model_vectors(model) -> tuple[dict, dict]:
    """Collect a factor model's vectors into two dicts, keyed by user ID and product code."""
    users_df = model.users.select("user_id", "features")
    products_df = model.products.select("product", "features")
    return dict(rows(users_df)), dict(rows(products_df))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match as multisets, comparing floats within ``tolerance`` and all other values exactly."""

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows = sorted(rows(actual), key=non_float_key)
    expected_rows = sorted(expected, key=non_float_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert non_float_key(row) == non_float_key(expected_row)
        for value, expected_value in zip(row, expected_row, strict=True):
            if isinstance(value, float):
                assert math.isclose(
                    value, expected_value, rel_tol=tolerance, abs_tol=tolerance
                ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows)
