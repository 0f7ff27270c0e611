"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.sources.tables import TABLE_SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)


def sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_transaction(**overrides) -> dict:
    """Build a transaction record from default values and the given overrides."""
    return {
        "transaction_id": "T1",
        "product_id": 1,
        "product_name": "Kettle",
        "product_category": "Home",
        "store_location": "North",
        "transaction_amount": 10.0,
        "return_reason": "No Return",
        "timestamp": START,
        "fraud_flag": 0,
        **overrides,
    }


def make_message(feed_id: int, received_at: datetime, **overrides) -> dict:
    return make_transaction(
        **{
            "feed_id": feed_id,
            "received_at": received_at,
            "transaction_id": f"M{feed_id}",
            **overrides,
        }
    )


def make_review(
    review_id: int,
    transaction_id: str,
    reviewed_at: datetime,
    verdict: str | None = None,
    **overrides,
) -> dict:
    base_fields = {
        "review_id": review_id,
        "transaction_id": transaction_id,
        "reviewed_at": reviewed_at,
    }
    return {
        **base_fields,
        "reviewer": f"analyst{review_id}",
        "verdict": verdict,
        **overrides,
    }


def make_arrow_table(records: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    records: list[dict],
    schema: StructType | str = schemas.TRANSACTION_SCHEMA,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def append_table_file(
    data_dir: Path | str, table: str, rows: list[dict] | pa.Table
) -> None:
    """Add a Parquet file to a table's directory. A streaming source reads the files in the order they were added."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / ".unfinished"
    pq.write_table(
        (
            make_arrow_table(rows, TABLE_SCHEMAS[table])
            if isinstance(rows, list)
            else rows
        ),
        staging_path,
    )
    os.utime(staging_path, (START.timestamp() + file_index,) * 2)
    staging_path.rename(table_dir / f"delivery-{file_index}.parquet")


def make_data_dir(data_dir: Path, **tables: list[dict] | pa.Table) -> str:
    """Create a data directory with the given tables and the sample's deployed models. All other tables are empty."""
    for table in TABLE_SCHEMAS:
        default_rows = (
            pq.read_table(f"{sample_dir('sf0.001')}/{table}.parquet")
            if table.startswith("deployed")
            else []
        )
        append_table_file(data_dir, table, tables.get(table, default_rows))
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(statement).to_arrow_table()


def write_csv_exports(data_dir: str, output_dir: Path, condition: str = "true") -> int:
    """Rebuild the CSV files stored in `transaction_csv_lines`. Return the line count, excluding headers."""
    output_dir.mkdir(exist_ok=True)
    query = f"SELECT file_name, list(line ORDER BY line_no) AS lines FROM transaction_csv_lines WHERE {condition}"
    exports = collect_dicts(run_sql(f"{query} GROUP BY file_name", data_dir))
    for export in exports:
        (output_dir / export["file_name"]).write_text(
            "\n".join(export["lines"]) + "\n", encoding="utf-8"
        )
    return sum(len(export["lines"]) - 1 for export in exports)


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries. Unlike `collect`, this returns timestamps in UTC."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls last."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order. Floats are compared with a small tolerance."""
    assert actual.schema.names == expected.schema.names
    actual_rows, expected_rows = (
        sorted(collect_dicts(data), key=_row_sort_key) for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run_case` in a thread pool with the `name` parameter of each selected test using the requesting fixture.

    Jobs on such small inputs spend most of their time waiting. Each test gets its result or exception from its future.
    """
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in dependent_tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_case, name) for name in names}


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return False, [_sort_key(item) for item in value]
    return value is None, float(f"{value:.9g}") if isinstance(value, float) else value


def _row_sort_key(row: dict) -> tuple:
    exact_values = [
        None if isinstance(value, float | list) else value for value in row.values()
    ]
    return _sort_key(exact_values), _sort_key(row)


def _values_match(found, wanted) -> bool:
    if type(found) is not type(wanted):
        return False
    if isinstance(found, dict):
        return list(found) == list(wanted) and _values_match(
            list(found.values()), list(wanted.values())
        )
    if isinstance(found, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return (
        math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
        if isinstance(found, float)
        else found == wanted
    )
