"""Helpers to ship this package to executors and run it on size-limited Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.sources.files import Files
from starloom.sources.scratch import get_shared_folder

Batches = Iterator[pa.RecordBatch]
BATCH_BYTES = 2**23
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "starloom-tasks.zip"
_upload_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors, and cap the Arrow batch size unless already configured.

    The cap matters because each text batch is copied several times into off-heap buffers that are
    not released afterwards.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    with _upload_lock:
        if not any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            files = Files(spark)
            path = f"{files.temporary_folder(get_shared_folder(spark), 'code').path}/{_ARCHIVE_NAME}"
            files.create(path, _zip_package(Path(__file__).parents[1]))
            spark.sparkContext.addPyFile(files.absolute(path))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Prepare the session and apply ``func`` with ``mapInArrow``."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(
        func, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def _zip_package(package_dir: Path) -> bytes:
    """Zip the package's Python modules.

    The archive is empty if the package was itself loaded from one, which Spark has already shipped.
    """
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
