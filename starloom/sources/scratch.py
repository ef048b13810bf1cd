"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage in a way that survives the loss of executors. It also tells the planner
its real size, and later steps read only the columns they need.
"""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starloom.sources.files import Files, TemporaryFolder, literal_path

_WRITE_OPTIONS = {
    # Without dictionary encoding, writes are faster and file size is closer to in-memory size.
    "parquet.enable.dictionary": False,
    # Small row groups allow high read parallelism even when there are few files.
    "parquet.block.size": 16 * 2**20,
}
_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when its ``scratch_scope`` or the application ends."""
    folder = Files(spark).temporary_folder(get_shared_folder(spark), prefix)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.discard()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write the rows to a scratch table and read them back, in the ``reader`` session if given."""
    path = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return _read_back(reader or rows.sparkSession, rows, path)


def materialize_partitions(
    rows: DataFrame, column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Write the rows partitioned by ``column`` and return one DataFrame per partition value.

    The partition column is dropped, and its values must not need path escaping. Spark then knows
    each partition's size and can broadcast a small one however large the others are.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'tables')}/rows"
    rows.write.options(**_WRITE_OPTIONS).partitionBy(column).parquet(path)
    partition_folders = Files(rows.sparkSession).names(path)
    reader = rows.sparkSession.read.schema(rows.drop(column).schema)

    def read_partition(folder: str) -> DataFrame:
        paths = (
            [literal_path(f"{path}/{folder}")] if folder in partition_folders else []
        )
        return reader.parquet(*paths) if paths else reader.parquet().limit(0)

    return {value: read_partition(f"{column}={value}") for value in values}


def save_result(rows: DataFrame, target: str | None) -> DataFrame:
    """Write a job's output to ``target``, which must not exist, or to a scratch folder if unset."""
    if not target:
        return materialize(rows)
    rows.write.parquet(target)
    return _read_back(rows.sparkSession, rows, target)


def _read_back(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    return spark.read.schema(rows.schema).parquet(literal_path(path))


def materialize_measured(
    rows: DataFrame, reader: SparkSession | None = None, **measures: str
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also collect SQL aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [expr(measure).alias(name) for name, measure in measures.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs), reader)
    return materialized_df, observation.get
