"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from functools import cached_property
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

BYTES_PER_CORE = 4 * 2**20


def is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def scanned_path(uri: str) -> str:
    """Convert a file URI reported by a scan to a plain path."""
    return unquote(uri).replace(":///", ":/", 1)


class Files:
    """Hadoop FileSystem wrapper. Accepts any Hadoop path, e.g. ``/data/x``, ``s3a://bucket/x``."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    @cached_property
    def _codecs(self):
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        )

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def exceeds(self, paths: Iterable[str], limit: int) -> bool:
        """Return whether the total size exceeds ``limit`` bytes, short-circuiting once it does."""
        return any(total > limit for total in accumulate(map(self.size, paths)))

    def names(self, folder: str) -> list[str]:
        """List a folder's non-hidden entries, or return an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not is_hidden(name))

    def is_compressed(self, path: str) -> bool:
        return self._codecs.getCodec(self._path(path)) is not None

    def read(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically via a rename. Raises FileExistsError if the path exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            fs.delete(temp_path, False)
            raise FileExistsError(path)

    def rename(self, path: str, new_path: str) -> None:
        fs, hadoop_path = self._locate(path)
        if not fs.rename(hadoop_path, self._path(new_path)):
            raise OSError(f"{path} could not be renamed to {new_path}.")

    def temporary_folder(self, parent: str, prefix: str) -> "TemporaryFolder":
        return TemporaryFolder(*self._locate(f"{parent}/{prefix}-{uuid.uuid4().hex}"))


class TemporaryFolder:
    """A new folder that is deleted when Spark shuts down, or earlier by ``discard``."""

    def __init__(self, fs, hadoop_path):
        self._system, self._location = fs, hadoop_path
        self.path: str = hadoop_path.toString()
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def repartition_small_input(df: DataFrame, paths: Iterable[str], key: str) -> DataFrame:
    """Repartition across all cores if the input files are too small for full parallelism.

    Rows with adjacent values of the unique ``key`` share a partition, which keeps partial
    aggregation effective. Large inputs are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if Files(df.sparkSession).exceeds(paths, num_cores * BYTES_PER_CORE):
        return df
    return df.repartition(num_cores, expr(f"{key} DIV 256"))
