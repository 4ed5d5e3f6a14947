"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from urllib.parse import unquote

from pyspark import SparkContext

_GLOB_SYMBOL = re.compile(r"[*?\[\]{}\\]")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return _GLOB_SYMBOL.sub(r"\\\g<0>", path)


def matching_paths(sc: SparkContext, pattern: str) -> list[str]:
    """List the files and directories that match the glob `pattern`."""
    fs, hadoop_path = _resolve_hadoop_path(sc, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def read_parquet_size(sc: SparkContext, uri: str) -> tuple[int, int]:
    """Read a Parquet file's row count and uncompressed size in bytes from its footer."""
    jvm = sc._jvm
    hadoop_conf = sc._jsc.hadoopConfiguration()
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(unquote(uri))
    row_groups = list(reader.readFooter(hadoop_conf, hadoop_path).getBlocks())
    return sum(group.getRowCount() for group in row_groups), sum(
        group.getTotalByteSize() for group in row_groups
    )


def touch(sc: SparkContext, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(sc, path)
    fs.create(hadoop_path, False).close()


class ScratchFolder:
    """A temporary directory removed on application exit. This is the only place where the library deletes anything."""

    def __init__(self, sc: SparkContext, parent_dir: str) -> None:
        self._context = sc
        self._path = f"{parent_dir.rstrip('/')}/halfstar-{uuid.uuid4().hex}"
        self._handed_out: set[str] = set()
        fs, hadoop_path = _resolve_hadoop_path(sc, self._path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def new_path(self, name: str) -> str:
        """Allocate a unique path inside the directory."""
        path = f"{self._path}/{name}-{uuid.uuid4().hex[:12]}"
        self._handed_out.add(path)
        return path

    def free(self, path: str) -> None:
        """Recursively delete a path allocated by `new_path`. Raise ValueError for any other path."""
        if path not in self._handed_out:
            raise ValueError(f"{path} was not made by this application")
        self._handed_out.remove(path)
        fs, hadoop_path = _resolve_hadoop_path(self._context, path)
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(sc: SparkContext, path: str) -> tuple:
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
