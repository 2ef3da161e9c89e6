"""The files of a folder tree, listed by Spark tasks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.session import checkpointed

ENTRIES_SCHEMA = "path string, is_folder boolean, size_bytes long, modified_us long"
ROWS_PER_BATCH = 10_000


def open_store(uri: str):
    """The file system of a full path, and the path's name there."""
    from posixpath import join

    from pyarrow import fs

    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    host, _, tail = rest.lstrip("/").partition("/")
    store, start = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    return store, join(start, tail)


def _entries(batches):
    """What each folder directly holds."""
    import pandas as pd
    from pyarrow import fs

    for batch in batches:
        for folder in batch["path"]:
            store, name = open_store(folder)
            found = store.get_file_info(fs.FileSelector(name))
            for start in range(0, len(found), ROWS_PER_BATCH):
                rows = [(f"{folder}/{x.base_name}", x.type == fs.FileType.Directory, x.size or 0, (x.mtime_ns or 0) // 1000)
                        for x in found[start:start + ROWS_PER_BATCH]]
                yield pd.DataFrame(rows, columns=["path", "is_folder", "size_bytes", "modified_us"])


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``object_key`` (path below ``root``, as it is), ``size_bytes`` and
    ``modified_at`` of every file, empty ones and names with '_' or '.' in front
    included, which Spark's own file sources skip.

    One pass for each level of folders: tasks share the folders of a level and
    find those of the next, so the driver only learns whether there are more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    top = store.makeQualified(path).toString()
    folders, levels = spark.createDataFrame([(top,)], "path string"), []
    while not levels or not folders.isEmpty():
        spread = folders.repartition(spark.sparkContext.defaultParallelism, "path")
        level = checkpointed(spread.mapInPandas(_entries, ENTRIES_SCHEMA))
        levels.append(level.where(~F.col("is_folder")))
        folders = level.where("is_folder").select("path")
    return reduce(DataFrame.unionAll, levels).select(
        F.substring("path", len(top) + 2, 2**31 - 1).alias("object_key"), "size_bytes",
        F.timestamp_micros("modified_us").alias("modified_at"))
