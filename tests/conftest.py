import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from flatlens.catalog import JOBS
from flatlens.models.features import FeatureMatrix
from flatlens.plans.stages import cleaned_listings
from flatlens.session import build_session
from tests.awkward import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.log.level": "ERROR",
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    return build_session("local[*,2]", settings)


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_settings


@pytest.fixture(scope="session")
def run_together(request):
    """Run a function concurrently for a test's selected ``name`` parameters; return the futures.

    Query planning dominates Spark's runtime on a few hundred rows, so this saves minutes.
    """

    def run(test, function):
        items = [item for item in request.session.items if item.function is test]
        names = dict.fromkeys(item.callspec.params["name"] for item in items)
        with ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(function, name) for name in names}

    return run


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Write the smallest sample tables with edge-case rows added and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def run_jobs(spark, data_dir, tmp_path_factory):
    """Run named jobs concurrently with their options; return futures of (result, output folder)."""

    def run_job(job, options, output_dir):
        if "output_dir" in inspect.signature(job).parameters:
            options = {"output_dir": str(output_dir), **options}
        return job(spark, data_dir, **options), output_dir

    def run(**options_by_job):
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(
                    run_job, JOBS[name], options, tmp_path_factory.mktemp(name)
                )
                for name, options in options_by_job.items()
            }

    return run


@pytest.fixture(scope="session")
def matrix(spark, data_dir):
    return FeatureMatrix.build(cleaned_listings(spark, data_dir))
