"""Files of the shared folder, opened by tasks through pyarrow (local paths, HDFS, S3, GCS)."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame

from sluice.session import new_work_dir


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path in it; the folder is made if it isn't there."""
    system, inside = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    system.create_dir(inside)
    return system, inside


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the shared folder and read back: computed once, and of a size that Spark knows when it plans joins."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
