"""Helpers for building small tables and comparing results."""

import io
import json
import math
import os
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlake.operators import chains, joins
from leadlake.schemas import TABLES

# JSON string columns, where differences in whitespace and escaping are not significant.
JSON_COLUMNS = ("metadata", "answers", "question_properties")

# Standard output is shared, so only one thread at a time can capture it.
_capture_lock = threading.Lock()


def data_dir(scale: str) -> str:
    """Return the directory of the shared test dataset for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(rows: Sequence, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries. Missing keys become nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Sequence, schema: StructType | str) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def write_tables(directory: Path, **tables: Sequence) -> str:
    """Write all input tables as Parquet with multiple row groups. Omitted tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(
            table, directory / f"{name}.parquet", row_group_size=len(table) // 4 + 1
        )
    return str(directory)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to the values and return the results in input order."""
    input_df = make_df(
        spark, list(enumerate(values)), f"position int, value {data_type}"
    ).repartition(1)
    results = input_df.select(
        "position", function(F.col("value")).alias("result")
    ).toArrow()
    return results.sort_by("position")["result"].to_pylist()


def run_sql(sql: str, directory: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(directory, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [
            v.astimezone(timezone.utc) if isinstance(v, datetime) else v
            for v in column.to_pylist()
        ]
        for column in table.columns
    ]
    return sorted(
        zip(*columns), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    json_columns: Sequence[str] = (),
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (
        collect_sorted_rows(_normalize_json_columns(table, json_columns))
        for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other


def _normalize_json_columns(table: pa.Table, json_columns: Sequence[str]) -> pa.Table:
    for name in set(json_columns) & set(table.column_names):
        normalized = [
            json.dumps(json.loads(text), sort_keys=True)
            for text in table[name].to_pylist()
        ]
        table = table.set_column(
            table.column_names.index(name), name, pa.array(normalized, pa.string())
        )
    return table


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def plans_for_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths: salted joins instead of broadcasts, and many partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.shuffle.partitions": "5",
    }
    with configured(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "HOT_KEY_ROWS", 3)
        patch.setattr(joins, "ROWS_PER_SALT", 3)
        patch.setattr(chains, "BLOCK_STATES", 4)
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with _capture_lock, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.select(F.spark_partition_id()).toArrow().column(0)
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


class Stop(Exception):
    """Raised to simulate a job failure."""


def stop(*args, **kwargs):
    """Raise Stop. Patch this over a function to make a job fail at that point."""
    raise Stop
