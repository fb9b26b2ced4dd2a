"""Test helpers for reading results and comparing them with each other or with DuckDB output."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from scorelake.sources.lake import Lake


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` on DuckDB, registering each table in ``data_dir`` as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and with a tolerance for doubles."""
    actual = _normalize_timestamps(actual)
    expected = _normalize_timestamps(expected)
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema)) == list(
        map(_type_name, expected.schema)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert got == wanted or all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the output of ``sql`` over the tables in ``data_dir``."""
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first. Select only ``columns`` if given."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def read_report(lake: Lake, name: str) -> dict:
    """Read the metrics from a job's JSON report."""
    return json.loads(Path(lake.path(f"reports/{name}.json")).read_text())


def read_records(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts for brute-force reference calculations."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast all timezone-aware timestamp columns to UTC."""
    utc = pa.timestamp("us", "UTC")
    types = [
        utc if getattr(field.type, "tz", None) else field.type for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _type_name(field: pa.Field) -> str:
    return (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, comparing doubles last so rounding errors do not determine the order."""
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table.schema[i].type == pa.float64()
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
