"""Read the input tables of one data folder as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `<root>/<name>.parquet` with the table's fixed column order.

    Selecting the schema's columns keeps every downstream plan independent
    of the physical column order and lets Catalyst prune unused columns at
    the scan.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = schemas.INPUTS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def playlist_rows(spark, root):
    return read_table(spark, root, "playlist_rows")


def library_files(spark, root):
    return read_table(spark, root, "library_files")


def staged_files(spark, root):
    return read_table(spark, root, "staged_files")


def playlist_exports(spark, root):
    return read_table(spark, root, "playlist_exports")


def export_files(spark, root):
    return read_table(spark, root, "export_files")


def library_changes(spark, root):
    return read_table(spark, root, "library_changes")
