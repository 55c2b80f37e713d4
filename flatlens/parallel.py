"""Helpers for running independent Spark actions concurrently and shipping code to executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from flatlens.sources.storage import write_scratch_file

_shipped_app_ids: set[str] = set()
_ship_package_lock = threading.Lock()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], max_workers: int = 8
) -> list:
    """Run the actions in a thread pool and return their results in input order.

    An iterative model fit leaves the cluster idle between its short jobs; concurrent fits use that
    time. Threads inherit the caller's job group and tags, so cancellation applies to their jobs too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        sc.addPyFile(write_scratch_file(spark, ".zip", buffer.getvalue()))
        _shipped_app_ids.add(sc.applicationId)
