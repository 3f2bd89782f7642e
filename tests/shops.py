"""Shop datasets for tests. All rows generated here are synthetic, and malformed rows are intentional."""

import random
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.sources.shop import SCHEMAS
from tests import brute_force
from tests.support import CART_EVENT_NAME, VIEW_NAME, day_to_datetime, make_log_line

CRAWLER_USER_ID = 999

EDGE_CASE_USER_IDS = [
    "007",
    "+7",
    "-3",
    "-0",
    " 7",
    "7 ",
    "7.0",
    "1e3",
    "٧",
    "anonymous",
    "",
    "-",
    "2147483647",
    "2147483648",
]
EDGE_CASE_USER_IDS += ["-2147483648", "-2147483649", "9" * 30, "0" * 30 + "8"]

EDGE_CASE_PRODUCT_CODES = [
    "hit ",
    "HIT",
    "007",
    "7",
    "a_b",
    'say "hi"',
    "it's",
    "café",
    "café",
    "ｚ",
    "😀",
    "x" * 900,
]
EDGE_CASE_PRODUCT_CODES += [
    "a :: b",
    "[c] => [d]",
    "back\\slash",
    "tab\there",
    "null",
    " ",
]

PRODUCT_CODES_BY_CATEGORY = [
    [f"a{category}-{index:02}" for index in range(12)] for category in range(4)
]


class Shop:
    """Reads and queries a directory of shop Parquet tables without Spark."""

    def __init__(self, path: Path):
        self.path = str(path)

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{self.path}/{name}.parquet").create_view(name)
            return connection.sql(statement).to_arrow_table()

    def calls(self, table_name: str) -> dict[int, dict]:
        return {request["request_id"]: request for request in self.table(table_name)}

    @cached_property
    def baskets(self) -> brute_force.Baskets:
        return brute_force.build_baskets(self.table("product_views"))

    @cached_property
    def user_vectors(self) -> dict[int, list[float]]:
        return {row["user_id"]: row["features"] for row in self.table("user_vectors")}

    @cached_property
    def product_vectors(self) -> dict[str, list[float]]:
        return {
            row["product"]: row["features"] for row in self.table("product_vectors")
        }


def write_shop(path: Path, **tables: list[tuple]) -> Shop:
    """Write all shop tables as Parquet, leaving unspecified ones empty. Requires an active SparkSession."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), path / f"{name}.parquet")
    return Shop(path)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate data for 80 users who each browse one category and a crawler, with edge cases in every table."""
    rng = random.Random(5)
    codes = [
        "hit",
        *EDGE_CASE_PRODUCT_CODES,
        *(code for category in PRODUCT_CODES_BY_CATEGORY for code in category),
    ]
    views = [(str(CRAWLER_USER_ID), code) for code in codes] + [
        ("998", code) for code in codes[:-2]
    ]
    for user in range(80):
        basket = rng.sample(
            PRODUCT_CODES_BY_CATEGORY[user % 4], rng.randint(1, 6)
        ) + rng.sample(EDGE_CASE_PRODUCT_CODES, rng.randint(0, 1))
        views += [
            (str(user), code)
            for code in basket
            + ["hit"] * rng.randint(0, 3)
            + ["HIT"] * rng.randint(0, 3)
        ]
    views += [(user, "hit") for user in [*EDGE_CASE_USER_IDS, None]] + [
        ("5", ""),
        ("5", None),
        (None, None),
    ]
    product_views = _make_stored_event_rows(views, rng)
    return {
        "product_views": product_views,
        "cart_adds": _make_stored_event_rows(
            [*rng.sample(views, len(views) // 2), ("500", "only-carted")], rng
        ),
        "event_log": _files(
            "logs", _make_log_lines(codes, product_views, rng), first_day=9, draw=rng
        ),
        "view_load_lines": _files(
            "loads", _make_bulk_load_lines(product_views, rng), first_day=8, draw=rng
        ),
        **_make_request_tables(codes, rng),
        **_make_vector_tables(codes, rng),
    }


def _make_stored_event_rows(events: list[tuple], draw: random.Random) -> list[tuple]:
    return [
        (
            f"{time}_{user}_{code}_ctx",
            user,
            code,
            draw.choice(["ctx", "ctx", "", None]),
            day_to_datetime(draw.randrange(12)),
        )
        for time, (user, code) in enumerate(events)
    ]


def _files(
    directory: str, lines: list[str], first_day: int, draw: random.Random
) -> list[tuple]:
    """Randomly assign lines to files with edge-case names. Two of the files share a load timestamp."""
    files = [
        ("b.tsv", 0),
        ("late/a b+c%20.tsv", 1),
        ("_é=1.tsv", 1),
        ("d.tsv", 2),
        ("a.tsv", 9),
    ]
    assignments = [(*draw.choice(files), line) for line in lines]
    return [
        (line_id, f"{directory}/{name}", day_to_datetime(first_day + delay), line)
        for line_id, (name, delay, line) in enumerate(assignments)
    ]


def _make_log_lines(
    codes: list[str], stored_views: list[tuple], draw: random.Random
) -> list[str]:
    event_names = [VIEW_NAME] * 4 + [
        CART_EVENT_NAME,
        "SearchEvent",
        VIEW_NAME.lower(),
        f"Legacy{VIEW_NAME}",
    ]
    users = [*range(60, 90), CRAWLER_USER_ID, 998, *EDGE_CASE_USER_IDS]
    lines = [
        make_log_line(
            draw.choice(users),
            draw.choice([*codes, "brand-new", ""]),
            10_000 + time,
            draw.choice(event_names),
        )
        for time in range(300)
    ]
    lines += [
        make_log_line(user, code, row_key.split("_")[0])
        for row_key, user, code, _, _ in stored_views[::9]
    ]
    lines += [
        make_log_line(2, "hit", "t_1"),
        make_log_line("1_2", "hit", "t"),
        make_log_line(3, "hit", ""),
    ]
    lines += [
        make_log_line(4, "hit", referrer=CART_EVENT_NAME),
        make_log_line(4, "7", referrer='"a,b"'),
        make_log_line(700, "brand-new"),
    ]
    lines += [",".join(make_log_line(6, "hit").split(",")[:n]) for n in (1, 14, 15)]
    lines += [
        "",
        "WARN lost connection",
        make_log_line(6, "7").replace(",", "\t"),
        VIEW_NAME + "," * 14,
    ]
    return lines + draw.sample(lines, 60) + [make_log_line(8, "brand-new")] * 150


def _make_bulk_load_lines(stored_views: list[tuple], draw: random.Random) -> list[str]:
    lines = [
        ",".join(field or "" for field in row[:4])
        for row in draw.sample(stored_views, 400)
    ]
    for row_key, *_ in draw.sample(stored_views, 30):
        lines += draw.sample(
            [
                f"{row_key},1,hit,new",
                f"{row_key},2",
                f"{row_key},,7",
                f"{row_key},,,",
                row_key,
            ],
            3,
        )
    lines += [
        "",
        ",1,hit,ctx",
        "k;1;hit;ctx",
        "k,1,hit,ctx,",
        'k,1,"a,b",ctx',
        "short-only,5",
        "K,1,a,b",
        "k ,1,a,b",
    ]
    return lines + [f"hot-key,{user},hit,ctx" for user in range(200)]


def _make_request_tables(
    codes: list[str], draw: random.Random
) -> dict[str, list[tuple]]:
    users = [*range(0, 90, 3), *[CRAWLER_USER_ID, 998, None] * 4, -3, 2**40]
    requested_codes = [*codes, *["hit"] * 20, "unheard-of", "", None]
    limits = [3, 3, 3, 1, 4, 20, 0, -1, None, 2**31 - 1]
    item_lists = [
        None,
        [],
        [None],
        codes,
        *(draw.choices(requested_codes, k=size) for size in (1, 2, 3, 5, 8, 40)),
    ]
    reco = [
        (
            request_id,
            day_to_datetime(draw.randrange(20)),
            *map(draw.choice, (users, limits, item_lists)),
        )
        for request_id in range(160)
    ]
    similar = [
        (request_id, day_to_datetime(draw.randrange(14)), draw.choice(requested_codes))
        for request_id in range(160)
    ]
    rebuilds = [
        (5, day_to_datetime(2), None, None),
        (1, day_to_datetime(11), 1, 0.0),
        (7, day_to_datetime(11), 2, 0.004),
        (2, day_to_datetime(6), 5, 1.0),
    ]
    rebuilds += [
        (3, day_to_datetime(12), 0, 0.01),
        (4, day_to_datetime(12), 3, 1.5),
        (6, day_to_datetime(1), 3, -0.1),
        (8, day_to_datetime(13), 3, float("nan")),
    ]
    return {
        "reco_requests": reco + reco[::9],
        "similar_requests": similar + similar[::9],
        "rebuild_requests": rebuilds,
    }


def _make_vector_tables(
    codes: list[str], draw: random.Random
) -> dict[str, list[tuple]]:
    def make_vector_rows(keys: list) -> list[tuple]:
        shared_vector, *unique_vectors = (
            [draw.gauss(0, 0.2) for _ in range(30)] for _ in keys
        )
        return list(
            zip(
                keys,
                [
                    [0.0] * 30,
                    shared_vector,
                    shared_vector,
                    shared_vector,
                    *unique_vectors,
                ],
            )
        )

    return {
        "user_vectors": make_vector_rows(
            [*range(0, 80, 2), CRAWLER_USER_ID, 998, 2**40]
        ),
        "product_vectors": make_vector_rows([*codes[::-1][:-2], "never-viewed"]),
    }
