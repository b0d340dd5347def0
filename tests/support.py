"""Helpers for building small test inputs and comparing results. All ids are synthetic."""

import importlib
import importlib.util
import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidroster.functions.times import instant
from bidroster.plans.catalog import PLANS
from bidroster.sources import schemas

T0 = instant("2025-03-03")
MICROS_PER_SECOND = 1_000_000


def trader(number):
    return f"00000000-0000-4000-8000-{number:012d}"


def vehicle(number):
    return f"00000000-0000-4000-9000-{number:012d}"


def format_trader_list(*trader_numbers):
    return "[" + ", ".join(map(trader, trader_numbers)) + "]"


def payload(**fields):
    return json.dumps(fields).encode()


def make_bid_line(timestamp, trader_number, vehicle_number):
    return json.dumps(
        {
            "bidding_timestamp": str(timestamp),
            "trader_id": trader(trader_number),
            "vehicle_id": vehicle(vehicle_number),
        }
    )


def make_trader_line(trader_number, categories):
    return json.dumps(
        {
            "trader_id": trader(trader_number),
            "name": f"Firm {trader_number}",
            "specialised_categories": categories,
        }
    )


def write_text_file(path, lines):
    """Write the lines to a file and return its path as a string."""
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def create_df(spark, data, schema):
    """Create a DataFrame from tuples and a DDL schema. Timestamps are given in epoch microseconds."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_raw_bids(spark, bids, delivered=T0):
    """Create raw bids from (timestamp, trader number, vehicle number) tuples, all with the same delivery time."""
    records = [
        (
            f"{timestamp:010d}",
            trader(trader_number),
            vehicle(vehicle_number),
            delivered * MICROS_PER_SECOND,
        )
        for timestamp, trader_number, vehicle_number in bids
    ]
    return create_df(spark, records, schemas.DELIVERED_BIDS_SCHEMA)


def create_raw_traders(spark, categories):
    """Create raw traders from a mapping of trader number to category string."""
    return create_df(
        spark,
        [
            (trader(trader_number), None, text)
            for trader_number, text in categories.items()
        ],
        schemas.TRADERS_SCHEMA,
    )


def messages(spark, events):
    """Create a messages DataFrame from (message id, epoch second, vehicle number, category) tuples."""
    records = [
        (
            message_id,
            epoch_second * MICROS_PER_SECOND,
            payload(vehicle_id=vehicle(vehicle_number), category=category),
        )
        for message_id, epoch_second, vehicle_number, category in events
    ]
    return create_df(spark, records, schemas.MESSAGES_SCHEMA)


def snapshots(spark, rankings):
    """Create snapshot history rows from (category, trader list string, epoch second) tuples."""
    return create_df(
        spark,
        [
            (category, trader_list, epoch_second * MICROS_PER_SECOND)
            for category, trader_list, epoch_second in rankings
        ],
        schemas.SNAPSHOTS_SCHEMA,
    )


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(tuples):
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def get_final_plan(df, capsys):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


@contextmanager
def started_ahead(work, cases):
    """Submit `work` to a thread pool for each case and yield a mapping of case to future.

    A plan on a small input leaves most cores idle, so running a few concurrently shortens the suite by minutes.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(work, case) for case in cases}
        pool.shutdown(cancel_futures=True)


def get_selected_cases(request):
    """Return the `case` parameter of each test in the requesting module that is selected for this pytest run."""
    return [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def get_reference_sql(plan_name):
    """Return the reference DuckDB SQL for a plan, or None if it has none."""
    module_name = f"{PLANS[plan_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), plan_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows (in any order) match the DuckDB query, and return the row count."""
    actual = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert [(f.name, _normalize_arrow_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_arrow_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(_to_sorted_tuples(actual), _to_sorted_tuples(expected))
    return actual.num_rows


def assert_same_rows(actual, expected, rel=1e-9):
    """Assert that two lists of tuples are equal, comparing floats with relative tolerance `rel`."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(value, rel=rel) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == tuple(approx_values)
    assert len(actual) == len(expected)


def _to_sorted_tuples(table):
    return sort_rows(zip(*table.to_pydict().values(), strict=True))


def _normalize_arrow_type(arrow_type):
    return (
        ("list", arrow_type.value_type) if pa.types.is_list(arrow_type) else arrow_type
    )
