"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flatlens.catalog import build_job_sql
from flatlens.models.learners import TreeSettings
from flatlens.schemas import TABLE_SCHEMAS, nan_to_null

JOB_SQL = build_job_sql()
NAN = float("nan")
CRAWLED_AT = datetime(2025, 5, 1, 12)
SMALL_TREE_SETTINGS = TreeSettings(forest_trees=5, forest_depth=5, boosting_trees=3)


def get_sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def make_listing(row_id: int, **values) -> dict:
    """Build a synthetic listing priced at 50 million per m², with optional overrides."""
    defaults = {
        "id": row_id,
        "listing_id": row_id,
        "district": "North",
        "ward": "First",
        "area_m2": 60.0,
        "bedrooms": 2.0,
        "total_price": 3_000_000_000,
        "crawled_at": CRAWLED_AT,
        "created_at": CRAWLED_AT,
        "db_updated_at": CRAWLED_AT,
    }
    return defaults | values


def make_profile(profile_id: int, **values) -> dict:
    """Build a buyer profile that exactly matches the default listing, with optional overrides."""
    defaults = {"budget_vnd": 3e9, "target_bedrooms": 2, "target_area_m2": 60.0}
    return {"profile_id": profile_id, **defaults, **values}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame for ``table_name``, converting NaN to null as the table reader does."""
    return nan_to_null(
        spark.createDataFrame(
            make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
        )
    )


def append_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet part file to an input table."""
    folder = data_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    existing_mtimes = [file.stat().st_mtime for file in folder.iterdir()]
    pq.write_table(table, file := folder / f"part-{len(existing_mtimes):03d}.parquet")
    if existing_mtimes:
        # File streams process files in modification time order, so the times must be distinct.
        os.utime(file, (max(existing_mtimes) + 1,) * 2)


def write_tables(data_dir: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Write all input tables to ``data_dir`` and return its path; omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_text(folder: Path) -> str:
    """Read and concatenate the part files of a text report written by Spark."""
    return "".join(part.read_text() for part in sorted(folder.glob("part-*")))


def run_sql(
    statement: str, data_dir: str, tables: Iterable[str] = tuple(TABLE_SCHEMAS)
) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in tables:
        path = Path(data_dir, f"{table_name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table_name)
    return connection.execute(statement)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring row order and floating-point rounding error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that a job's result matches the output of its reference SQL."""
    expected = run_sql(JOB_SQL[job_name], data_dir)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(map(tuple, result_df.collect()), expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final adaptive (AQE) physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute a DataFrame and return the column names and row count of each shuffle."""
    df.collect()
    stats = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((list(node.schema().fieldNames()), records_written))
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else []
    return stats


def _sort_key(row: Sequence) -> tuple:
    def key(value):
        return value is None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return tuple(map(key, row))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
