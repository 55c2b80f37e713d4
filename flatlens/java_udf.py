"""Java UDFs compiled from this package's source files, for loops that vectorize poorly.

They are compiled with Janino, which ships with Spark, so no JDK or build step is needed. Janino
does not support lambdas and ignores generic type arguments.
"""

import io
import threading
import zipfile
from collections.abc import Callable
from functools import partial
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flatlens.sources.storage import write_scratch_file

_registered_udfs: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()
_registration_lock = threading.Lock()


def java_udf(
    spark: SparkSession, source: Path, return_type: str
) -> Callable[..., Column]:
    """Return the UDF named after ``source``, shipping it to executors on first use in a session."""
    name = f"flatlens_{source.stem}"
    with _registration_lock:
        if name not in _registered_udfs.setdefault(spark, set()):
            compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
            compiler.cook(source.read_text(encoding="utf-8"))
            jar_buffer = io.BytesIO()
            with zipfile.ZipFile(jar_buffer, "w") as jar:
                for class_name, bytecode in compiler.getBytecodes().items():
                    jar.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
            spark.sql(
                f'ADD JAR "{write_scratch_file(spark, ".jar", jar_buffer.getvalue())}"'
            )
            udf = (
                compiler.getClassLoader()
                .loadClass(f"flatlens.{source.stem}")
                .newInstance()
            )
            jvm_return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
                return_type
            )
            spark._jsparkSession.udf().register(name, udf, jvm_return_type)
            _registered_udfs[spark].add(name)
    return partial(F.call_udf, name)
