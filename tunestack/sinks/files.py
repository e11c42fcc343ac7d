"""Table, report and playlist-file sinks.

Paths may be local or any file system Hadoop can reach; file names inside
a folder are chosen by this module, and only files it wrote in the same
call are renamed or replaced.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pandas as pd
from pyspark.sql import DataFrame


def _hadoop_fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _rename_over(spark, source, target) -> None:
    """Rename a file; one that is already at the target is replaced in the same step."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(source, target, options)


def stamp(now: dt.datetime | None = None) -> str:
    """Report time stamp, YYYY-MM-DD-HH-MM-SS."""
    return (now or dt.datetime.now()).strftime("%Y-%m-%d-%H-%M-%S")


def write_report(df: DataFrame, folder: str, name: str, when: str | None = None,
                 single_file: bool = False, replace: bool = False) -> str | None:
    """Write df as `<folder>/<name>[_<stamp>].csv` with a header; return the path.

    Nothing is written for an empty report. The report is a folder of ordered
    part files, each written by its own task. With single_file, for small
    reports, one task writes one file. A report of the same name stays and the
    new one gets a number after its name; with replace, a single file takes its
    place in one step. Quotes are escaped by doubling and
    nothing is trimmed; nulls and empty strings are both written as nothing.
    """
    spark = df.sparkSession
    if df.isEmpty():
        return None
    base = f"{folder.rstrip('/')}/{name}_{when}" if when else f"{folder.rstrip('/')}/{name}"
    target, number = f"{base}.csv", 1
    while not replace and file_exists(spark, target):
        number += 1
        target = f"{base}_{number}.csv"
    single_file = single_file or replace
    out = df.coalesce(1) if single_file else df
    tmp = f"{folder.rstrip('/')}/_tmp_{uuid.uuid4().hex}" if single_file else target
    (out.write.option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(tmp))
    if single_file:
        fs, tmp_path, jvm = _hadoop_fs(spark, tmp)
        part = [s.getPath() for s in fs.listStatus(tmp_path) if s.getPath().getName().startswith("part-")][0]
        _rename_over(spark, part, jvm.org.apache.hadoop.fs.Path(target))
        fs.delete(tmp_path, True)
    return target


def write_m3u8(lines: DataFrame, folder: str) -> DataFrame:
    """Write one UTF-8, LF-terminated file per playlist_file under folder.

    Rows are brought together per file and sorted by line_no inside each
    task; an Arrow-batched pandas function streams them to a temporary
    name and renames it over the old file, so a retried task rewrites the
    same file. Returns (playlist_file, lines) per written file.
    """
    root = folder.rstrip("/")

    def write(batches):
        import pyarrow.fs as pafs
        fs, base = pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)
        fs.create_dir(base, recursive=True)
        current, handle, tmp, count = None, None, None, 0
        done = []

        def close():
            if handle is not None:
                handle.close()
                fs.move(tmp, f"{base}/{current}")
                done.append((current, count))

        for pdf in batches:
            for name, line in zip(pdf["playlist_file"], pdf["line"]):
                if name != current:
                    close()
                    current, count = name, 0
                    tmp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
                    handle = fs.open_output_stream(tmp)
                handle.write((line + "\n").encode("utf-8"))
                count += 1
        close()
        if done:
            yield pd.DataFrame(done, columns=["playlist_file", "lines"])

    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lines.repartition(n, "playlist_file").sortWithinPartitions("playlist_file", "line_no")
    return ordered.select("playlist_file", "line").mapInPandas(write, "playlist_file string, lines long")


def file_exists(spark, path: str) -> bool:
    fs, p, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


