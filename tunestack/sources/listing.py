"""Listing a folder tree and reading audio tags, as distributed jobs.

A tree is listed level by level, and the folders of each level are dealt out to
all tasks anew, so one huge top-level folder is listed in parallel, too. Unlike Spark's binaryFile source this keeps empty files and names
starting with '.' or '_' (AppleDouble files, '_Extras' folders), which are
real members of a music library.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import text as tx
from ..session import shared_dir

LISTING = "file_path string, size_bytes long, modified_at timestamp"


def _fs(root: str):
    import pyarrow.fs as pafs
    return pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)


def list_files(spark: SparkSession, root: str, suffixes=None) -> DataFrame:
    """Regular files under root, paths relative to it, optionally by suffix (any case).

    An absent root gives no rows. A folder that vanishes meanwhile counts as
    empty.
    """
    shared_dir(spark)
    root, n = root.rstrip("/"), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def members(batches):
        import pyarrow.fs as pafs
        fs, base = _fs(root)
        for pdf in batches:
            for folder in pdf["folder"]:
                found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
                yield pd.DataFrame([(i.path[len(base) + 1:], i.size, i.mtime, i.type == pafs.FileType.Directory)
                                    for i in found if i.type != pafs.FileType.NotFound],
                                   columns=["file_path", "size_bytes", "modified_at", "is_folder"])

    folders, levels = spark.createDataFrame([("",)], "folder string"), []
    while True:
        level = folders.repartition(n).mapInPandas(members, f"{LISTING}, is_folder boolean").checkpoint()
        levels.append(level.filter("not is_folder").drop("is_folder"))
        folders = level.filter("is_folder").select(F.col("file_path").alias("folder"))
        if folders.isEmpty():
            break
    files = reduce(DataFrame.unionByName, levels)
    if suffixes is not None:
        files = files.filter(tx.file_suffix("file_path").isin(*suffixes))
    return files


def read_tags(files: DataFrame, root: str, reader: Callable[[bytes], tuple[list, float | None]]) -> DataFrame:
    """Tags, length and read error of each listed file, read on the executors.

    reader maps a file's bytes to (tags as [(name, [values])], length in
    seconds); an exception becomes read_error instead of failing the job,
    and a file that vanished after listing gets 'FILE_NOT_FOUND'. Filter
    the listing by suffix first: Catalyst cannot push filters below this
    step.
    """

    def read(batches):
        fs, base = _fs(root.rstrip("/"))
        for pdf in batches:
            tags, lengths, errors = [], [], []
            for path in pdf["file_path"]:
                try:
                    with fs.open_input_stream(f"{base}/{path}") as fh:
                        data = fh.read()
                except FileNotFoundError:
                    tags.append(None), lengths.append(None), errors.append("FILE_NOT_FOUND")
                    continue
                try:
                    t, length = reader(data)
                    tags.append([{"name": k, "values": list(v)} for k, v in t] if t else None)
                    lengths.append(length)
                    errors.append(None)
                except Exception as exc:
                    tags.append(None), lengths.append(None), errors.append(str(exc))
            yield pdf.assign(tags=tags, length_s=lengths, read_error=errors)

    out = files.select("file_path", "size_bytes", "modified_at")
    return out.mapInPandas(read, schemas.LIBRARY_FILES)
