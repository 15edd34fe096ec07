"""Test data builders and assertion helpers. All IDs, scores and timestamps are synthetic."""

import math
import random
from collections import namedtuple
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from kinrec.sources.tables import SCHEMAS

START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
INVALID_RATINGS = [
    (None, 1, 3.0),
    (1, None, 3.0),
    (1, 1, None),
    (1, 2, math.nan),
    (2, 1, math.inf),
    (2, 2, -math.inf),
]
SCORES = (-2.0, -1.0, 0.0, 1.0, 2.0, 2.5, 3.0, 4.0, 4.0, 5.0, 5.0)

Visit = namedtuple("Visit", "visit_id user_id item_id kind visit_ts received_ts")


def table(spark, name, rows) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def create_ratings_df(spark, rows) -> DataFrame:
    """Create a ratings DataFrame from SQL literals, which Spark reads without starting Python workers."""

    def to_sql_literal(row):
        user, item, score = ("NULL" if value is None else f"'{value}'" for value in row)
        return f"(bigint({user}), bigint({item}), double({score}))"

    values = ", ".join(map(to_sql_literal, rows or [(0, 0, 0)]))
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS ratings(user_id, item_id, score) WHERE {bool(rows)}"
    )


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def generate_ratings(seed: int, users: int = 40, items: int = 30) -> list[tuple]:
    """Generate valid ratings with three hot items, a user who rated every item, duplicates, conflicts and negative IDs."""
    rng = random.Random(seed)
    rows = [(-3, item, rng.choice((-1.0, 0.0))) for item in range(items)]
    for user in range(-3, users):
        rated_items = [item for item in range(3) if rng.random() < 0.7] + rng.sample(
            range(3, items), rng.randint(0, 4)
        )
        rows += [
            (user, item, rng.choice(SCORES))
            for item in rated_items
            for _ in range(rng.choice((1, 1, 1, 1, 2, 3)))
        ]
    return rows


def generate_rating_events(
    seed: int, count: int = 90, users: int = 44, items: int = 33
) -> list[tuple]:
    """Generate rating events in arrival order, including late, redelivered and invalid events and tied timestamps."""
    rng = random.Random(seed)
    user_item_pairs = [
        (rng.randrange(users), rng.randrange(items)) for _ in range(count // 2)
    ] + [(None, 1), (1, None)]
    events = []
    for event_id in range(count):
        kind = rng.choice(("rate",) * 6 + ("unrate", "unrate", "RATE ", None))
        score = None if kind == "unrate" else rng.choice((*SCORES, math.nan))
        event_time = None if rng.random() < 0.05 else at(rng.randrange(6))
        events.append(
            (
                event_id,
                *rng.choice(user_item_pairs),
                kind,
                score,
                event_time,
                at(event_id),
            )
        )
        if rng.random() < 0.15:
            events.append(rng.choice(events))
    return events


def generate_visits(seed: int, count: int = 200) -> list[tuple]:
    """Generate visits on a 10-minute grid so that gaps of exactly 30 minutes and tied timestamps are common."""
    rng = random.Random(seed)
    visits = []
    for visit_id in rng.sample(range(count), count):
        minute = (
            10 * rng.randrange(60)
            + rng.choice((0, 0, 0, 0.25))
            + rng.choice((0, 0, 0, 2880))
        )
        delay = rng.choice((0, 1, 5, 1440, 1441))
        user = rng.choice((0, 0, 0, 0, 1, 1, 2, None))
        item = rng.choice((*range(12), None))
        kind = rng.choice(("view", "view", "view", "buy", "buy", "cart", " View", None))
        event_time = None if rng.random() < 0.04 else at(minute)
        visits.append(Visit(visit_id, user, item, kind, event_time, at(minute + delay)))
        if rng.random() < 0.1:
            visits.append(rng.choice(visits))
    return visits


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def collect_shuffle_metrics(
    df: DataFrame, metric: str = "shuffleRecordsWritten"
) -> list[int]:
    """Re-execute a DataFrame from the ``shuffling`` session and return a metric per shuffle (default: rows written)."""
    df = df.select("*")
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def assert_rows_equal(actual, expected, tolerance: float = 2e-9) -> None:
    """Assert that rows match in any order, comparing floats (including nested ones) within a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted((list(_flatten_values(row)) for row in rows), key=_order)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == [
                (
                    pytest.approx(x, 1e-9, tolerance, nan_ok=True)
                    if type(x) is float
                    else x
                )
                for x in expected_row
            ]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert expected.num_rows > 0
    assert_rows_equal(result_df, expected.to_pylist())


def submit_sql_checks(
    request, spark, data_dir: str, queries: dict, statements: dict
) -> dict[str, Future]:
    """Run ``assert_matches_sql`` concurrently for the selected tests in the requesting module.

    On small tables, runtime is dominated by query planning, which is single-threaded.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [
        item.callspec.params["name"]
        for item in selected_tests
        if item.module is request.module
    ]

    def check_query(name: str) -> None:
        assert_matches_sql(queries[name](spark, data_dir), statements[name], data_dir)

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


def _flatten_values(value):
    if isinstance(value, (dict, list, tuple)):
        for element in value.values() if isinstance(value, dict) else value:
            yield from _flatten_values(element)
    elif isinstance(value, datetime):
        yield value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        ).isoformat()
    else:
        yield value


def _order(leaves):
    floats = [leaf for leaf in leaves if isinstance(leaf, float)]
    return [repr(leaf) for leaf in leaves if not isinstance(leaf, float)], [
        (math.isnan(x), x) for x in floats
    ]
