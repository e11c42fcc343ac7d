"""Fixed schemas of the input tables and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

TAGS = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("values", T.ArrayType(T.StringType())),
]))

PLAYLIST_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_ord", T.LongType()),
    T.StructField("track_uri", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_names", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("added_at", T.TimestampType()),
])

LIBRARY_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("tags", TAGS),
    T.StructField("length_s", T.DoubleType()),
    T.StructField("read_error", T.StringType()),
])

STAGED_FILES = T.StructType([
    T.StructField("source", T.StringType()),
    *LIBRARY_FILES.fields[1:],
])

PLAYLIST_EXPORTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])

LIBRARY_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    *LIBRARY_FILES.fields[1:],
])

EXPORT_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

INPUTS = {
    "export_files": EXPORT_FILES,
    "playlist_rows": PLAYLIST_ROWS,
    "library_files": LIBRARY_FILES,
    "staged_files": STAGED_FILES,
    "playlist_exports": PLAYLIST_EXPORTS,
    "library_changes": LIBRARY_CHANGES,
}

LIBRARY_INDEX = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("artist_raw", T.StringType()),
    T.StructField("title_raw", T.StringType()),
    T.StructField("album_raw", T.StringType()),
    T.StructField("artist_canonical", T.StringType()),
    T.StructField("title_canonical", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
])

KEY = ["artist_canonical", "title_canonical"]
