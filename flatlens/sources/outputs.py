"""Writers for job outputs."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from flatlens.schemas import TEXT, build_schema
from flatlens.sources import storage
from flatlens.sources.tables import CSV_DIALECT, create_local_dataframe

logger = logging.getLogger(__name__)

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# An explicit line separator stops CRLF inside a field from being normalized to the file's ending.
_CSV_OPTIONS = {**CSV_DIALECT, **_TIMESTAMP_OPTIONS, "lineSep": "\n"}
_JSON_OPTIONS = {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}


class OutputFolder:
    """A folder of named job outputs.

    Each output is written to a ``<name>.<format>`` subfolder, overwriting any from a previous or
    interrupted run; nothing else in the folder is modified. DataFrame writers read the saved data
    back and return it, so downstream stages do not recompute it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path) if path else storage.make_unique_path(spark, "output")

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as Parquet."""
        return self._save(name, df, "parquet", {})

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as UTF-8 CSV. Empty strings read back as null; other strings round-trip."""
        return self._save(name, df, "csv", _CSV_OPTIONS)

    def json(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as JSON Lines, including null fields."""
        return self._save(name, df, "json", _JSON_OPTIONS)

    def text(self, name: str, lines: Sequence[str]) -> None:
        """Save a short human-readable report."""
        self._save_text(f"{name}.txt", "\n".join(lines))

    def document(self, name: str, content: Mapping) -> None:
        """Save a small nested result, such as a run's metrics, as one JSON object."""
        self._save_text(f"{name}.json", json.dumps(content, ensure_ascii=False))

    def subfolder(self, name: str) -> "OutputFolder":
        """Return an ``OutputFolder`` for the subfolder ``name``."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def _save_text(self, name: str, text: str) -> None:
        df = create_local_dataframe(self.spark, [(text,)], build_schema(value=TEXT))
        df.write.mode("overwrite").text(f"{self.path}/{name}")
        logger.info("Wrote %s/%s", self.path, name)

    def _save(
        self, name: str, df: DataFrame, file_format: str, options: dict
    ) -> DataFrame:
        path = f"{self.path}/{name}.{file_format}"
        df.write.save(path, file_format, mode="overwrite", **options)
        logger.info("Wrote %s", path)
        return self.spark.read.load(path, file_format, df.schema, **options)
