"""Every ``query`` that a test here names is run on three shops: a recorded, an odd and an empty one.

On so few rows a query leaves most cores idle, so the selected ones are run side by side.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from aislewise.queries.catalog import supports_output_folder
from tests.shops import Shop, make_edge_case_tables, write_shop
from tests.support import get_recorded_data_dir

SHOP_NAMES = ("recorded", "odd", "empty")


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "shop_name" in metafunc.fixturenames:
        statistical = metafunc.definition.get_closest_marker("statistical")
        metafunc.parametrize("shop_name", SHOP_NAMES[:1] if statistical else SHOP_NAMES)


@pytest.fixture(scope="package")
def shops(spark, tmp_path_factory) -> dict[str, Shop]:
    return {
        "recorded": Shop(Path(get_recorded_data_dir())),
        "odd": write_shop(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_shop(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="package")
def outputs(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="package")
def runs(request, spark, shops, outputs) -> Iterator[dict[tuple, Future]]:
    def run(query, shop_name: str) -> pa.Table:
        kept = (
            {"output": str(outputs / query.__name__ / shop_name)}
            if supports_output_folder(query)
            else {}
        )
        return query(spark, shops[shop_name].path, **kept).toArrow()

    selected = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    cases = dict.fromkeys((params["query"], params["shop_name"]) for params in selected)
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def shop(shops, shop_name) -> Shop:
    return shops[shop_name]


@pytest.fixture
def output(outputs, query, shop_name) -> str:
    """The folder in which the query kept what it wrote."""
    return str(outputs / query.__name__ / shop_name)


@pytest.fixture
def result(runs, query, shop_name) -> pa.Table:
    return runs[query, shop_name].result()
