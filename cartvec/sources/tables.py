"""Reading tables from a folder, with declared schemas where the data is raw.

A *tables folder* holds one dataset per table, named ``<table>.parquet``
(a file or a directory of part files).  Landed event tables can also be JSON
Lines directories, read with their declared schema and never inferred.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark's file stream skips files much older than the newest one seen; this age keeps them all.
ANY_FILE_AGE = "36500d"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_landed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """A landed event table (JSON Lines or Parquet) read with its declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def _local_file(path: str) -> bool:
    """Whether ``path`` is a single file on the local file system."""
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        return False
    return os.path.isfile(parsed.path if parsed.scheme else path)


def stream_path(path: str) -> str:
    """A path that Spark's file stream source accepts.

    The source watches folders; a single local file is given as a glob that
    matches only that file.  Archives on distributed storage are folders.
    """
    return f"{path}*" if _local_file(path) else path
