"""Job registry, and the reference SQL that defines the expected output of many jobs."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from flatlens.plans import (
    amenities,
    analysis,
    cleaning,
    duplicates,
    exploration,
    features,
    intake,
    pricing,
    profiling,
    recommendations,
    recrawls,
    segments,
)
from flatlens.streaming import counts, market, records

_JOB_MODULES = (
    analysis,
    intake,
    profiling,
    cleaning,
    duplicates,
    recrawls,
    amenities,
    exploration,
    features,
    pricing,
    segments,
    recommendations,
    records,
    counts,
    market,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def _load_sql_files() -> dict[str, str]:
    sql_dirs = (
        resources.files(f"flatlens.{package}") / "sql"
        for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def build_job_sql() -> dict[str, str]:
    """Build a DuckDB query over the input tables for each job that has reference SQL.

    A file under ``sql/`` may select from other files by name; these are included as CTEs. The
    queries serve as test oracles, so they use brute force for the sake of clarity.
    """
    sql_by_name = _load_sql_files()

    def get_dependencies(name: str) -> list[str]:
        direct_deps = [
            table
            for table in re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[name])
            if table in sql_by_name
        ]
        return [
            dep for table in direct_deps for dep in (*get_dependencies(table), table)
        ]

    def build_query(name: str) -> str:
        cte_names = dict.fromkeys([*get_dependencies(name), name])
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in JOBS if name in sql_by_name}
