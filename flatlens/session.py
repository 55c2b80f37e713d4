"""Spark session configuration for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so wide plans run faster as several small ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Folds and iterations reuse plans; the default cache of 100 classes forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, codegen performs a remote lookup for each unresolved name.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every stage allocates a whole block to broadcast its tasks, and a fit has thousands of stages.
    "spark.broadcast.blockSize": "512k",
    # Recording the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("flatlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
