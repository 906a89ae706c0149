"""Helpers for shipping this package to executors and accessing shared storage from Python tasks."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from urllib.parse import urlparse
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

import hiretally
from hiretally.sources.scratch import new_scratch_path

_sessions_with_package: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(hiretally.__file__).parent
    if sc in _sessions_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = qualified(spark, f"{new_scratch_path(spark, 'code')}.zip")
    with create(path) as file:
        file.write(zip_buffer.getvalue())
    sc.addPyFile(path)
    _sessions_with_package.add(sc)


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified as Spark resolves it, so it refers to the same location on every node."""
    hadoop_path, filesystem = _hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Create the folder and return its qualified path. Raise if it is not empty, as writers never overwrite data."""
    hadoop_path, filesystem = _hadoop_path(spark, path)
    if filesystem.exists(hadoop_path) and len(filesystem.listStatus(hadoop_path)):
        raise FileExistsError(f"{path} is not empty")
    filesystem.mkdirs(hadoop_path)
    return qualified(spark, path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlparse(path).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        "s3" + path.removeprefix(scheme) if scheme == "s3a" else path
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a qualified path for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so failed or retried tasks leave no partial output."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            yield file
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, fs_path)
