"""Merging the small files of a Parquet folder that a stream keeps filling.

The stream's own folder is never changed.  Each merge writes its files to a new
folder under ``merged``, ``run=<id>/data``, and then, as its last step, the names
of the files they replace, ``run=<id>/replaced``.  Readers take the files of the
stream and of all finished merges, without the replaced ones, and so see every
row exactly once, also while a merge runs, after one that stopped halfway, and
when the stream adds files meanwhile.  One merge may run at a time.

Replaced files stay where they are, because readers may still use them."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from privlake.session import checkpointed
from privlake.sources.lake import exists, list_folders

FILE_BYTES = 128 * 2**20


def _folder(path: Column) -> Column:
    """The partition folders in a file's path, such as ``day=2026-01-31``."""
    return F.regexp_extract(path, "((?:/[^/=]+=[^/]*)*)/[^/]*$", 1)


def _finished(spark: SparkSession, merged: str) -> list[str]:
    runs = (f"{merged}/{name}" for name in list_folders(spark, merged))
    return [run for run in runs if exists(spark, f"{run}/replaced/_SUCCESS")]


def live_files(spark: SparkSession, raw: str, merged: str) -> DataFrame:
    """``path``, ``folder`` (partition folders) and ``length`` of the files that
    readers use now.  Files that the stream has not committed are left out."""
    runs = _finished(spark, merged)
    files = spark.read.format("binaryFile").load(raw).select("path", "length")
    if runs:
        for run in runs:
            files = files.unionAll(spark.read.format("binaryFile").load(f"{run}/data").select("path", "length"))
        files = files.join(spark.read.parquet(*(f"{run}/replaced" for run in runs)), "path", "left_anti")
    return files.select("path", _folder(F.col("path")).alias("folder"), "length")


def _read(spark: SparkSession, raw: str, paths: list[str]) -> DataFrame:
    """The rows of some files, with the place that each row has in them."""
    schema = spark.read.parquet(raw).schema
    by_root: dict[str, list[str]] = {}
    for path in paths:
        root = re.sub("(/[^/=]+=[^/]*)*/[^/]*$", "", path)
        by_root.setdefault(root, []).append(path)
    parts = [spark.read.schema(schema).option("basePath", root).parquet(*names).select("*", "_metadata")
             for root, names in sorted(by_root.items())]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part)
    return rows


def read_once(spark: SparkSession, raw: str, merged: str) -> DataFrame:
    """The folder's rows, each exactly once, from merged files where there are any."""
    if not _finished(spark, merged):
        return spark.read.parquet(raw)
    return _read(spark, raw, [r.path for r in live_files(spark, raw, merged).collect()]).drop("_metadata")


def files_to_merge(files: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """``path``, ``folder`` and ``n_parts`` of the files to merge: in each folder
    with more than one file per started ``file_bytes``, the smallest ones, as few
    as bring it down to that number.  They become ``n_parts`` files."""
    folder = Window.partitionBy("folder")
    rising = folder.orderBy("length", "path").rowsBetween(Window.unboundedPreceding, 0)

    def parts(size: str) -> Column:
        return F.greatest(F.ceil(F.col(size) / file_bytes), F.lit(1))

    sized = files.withColumns({
        "rank": F.count("path").over(rising), "size_up_to": F.sum("length").over(rising),
        "n_files": F.count("path").over(folder), "size": F.sum("length").over(folder)})
    enough = F.col("n_files") - F.col("rank") + parts("size_up_to") <= parts("size")
    chosen = (sized.where(F.col("n_files") > parts("size"))
              .withColumn("last", F.min(F.when(enough, F.struct("rank", parts("size_up_to").alias("n_parts")))).over(folder)))
    return chosen.where(F.col("rank") <= F.col("last.rank")).select("path", "folder", "last.n_parts")


def merge_small_files(spark: SparkSession, raw: str, merged: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge until no folder has more than one file per started ``file_bytes``,
    and return how many files were replaced.  Folders that need no merging keep
    their files.  Merged files can be smaller than what went into them, which may
    call for another pass; each pass leaves fewer files."""
    replaced = 0
    while True:
        chosen = checkpointed(files_to_merge(live_files(spark, raw, merged), file_bytes))
        paths = [r.path for r in chosen.select("path").collect()]
        if not paths:
            return replaced
        folders = chosen.select("folder", "n_parts").distinct()
        n_files = folders.agg(F.sum("n_parts")).first()[0]
        rows = _read(spark, raw, paths)
        columns = [c for c in rows.columns if c != "_metadata"]
        by = [part.split("=", 1)[0] for part in chosen.first().folder.strip("/").split("/") if part]
        name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        spread = (rows.withColumns({"folder__": _folder(name), "place__": place})
                  .join(folders.select(F.col("folder").alias("folder__"), "n_parts"), "folder__")
                  .repartition(n_files, "folder__", F.pmod("place__", "n_parts")))
        run = f"{merged}/run={uuid.uuid4().hex}"
        spread.select(columns).write.partitionBy(*by).parquet(f"{run}/data")
        chosen.select("path").write.parquet(f"{run}/replaced")
        replaced += len(paths)
