"""Shared storage utilities for binary file I/O in tasks and for intermediate results."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from tallyhouse.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing on any file system that Arrow supports."""
    fs, path = _resolve_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and clean up its shuffle files.

    Shuffle files are as large as the corpus and would otherwise remain until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
