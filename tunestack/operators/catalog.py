"""Library index and playlist entries: the two sides of every match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx


def audio_files(files: DataFrame, suffixes=tx.AUDIO_SUFFIXES, path_col: str = "file_path") -> DataFrame:
    """Keep files whose last suffix, in any case, is an audio suffix."""
    return files.filter(tx.file_suffix(path_col).isin(*suffixes))


def chosen_tags(tags_col: str = "tags") -> dict:
    """Artist, title and album tag values: ID3 frame first, then the Vorbis name."""
    return {
        "artist_tag": F.coalesce(tx.tag_value(tags_col, "TPE1"), tx.tag_value(tags_col, "artist")),
        "title_tag": F.coalesce(tx.tag_value(tags_col, "TIT2"), tx.tag_value(tags_col, "title")),
        "album_tag": F.coalesce(tx.tag_value(tags_col, "TALB"), tx.tag_value(tags_col, "album")),
    }


def library_index(files: DataFrame, root_name: str = "Music", keep: tuple[str, ...] = ()) -> DataFrame:
    """One index row per audio file, unreadable files included, with the columns `keep` of `files`.

    An empty artist falls back to the parent folder's name (root_name at
    the top level), an empty title to the file stem; the album has no
    fallback. duration_ms is null when the length is unknown or zero.
    """
    tags = chosen_tags()
    audio = audio_files(files).select("file_path", "tags", "length_s", *keep)
    out = audio.select(
        "file_path",
        F.coalesce(tx.nonempty(tags["artist_tag"]), tx.parent_name("file_path", root_name)).alias("artist_raw"),
        F.coalesce(tx.nonempty(tags["title_tag"]), tx.file_stem("file_path")).alias("title_raw"),
        tags["album_tag"].alias("album_raw"),
        tx.duration_ms("length_s").alias("duration_ms"),
        *keep,
    )
    return out.select(
        "file_path", "artist_raw", "title_raw", "album_raw",
        tx.canonicalize("artist_raw").alias("artist_canonical"),
        tx.canonicalize("title_raw").alias("title_canonical"),
        "duration_ms", *keep,
    )


def playlist_entries(rows: DataFrame) -> DataFrame:
    """Playlist rows with playlist name, flags, primary artist and the key.

    All input columns pass through unchanged; repeated rows stay.
    """
    out = rows.withColumns({
        "playlist_name": tx.playlist_name("source_file"),
        "is_liked": tx.is_liked("source_file"),
        "is_top_songs": tx.is_top_songs("source_file"),
        "primary_artist": tx.primary_artist("artist_names"),
    })
    return out.withColumns({
        "artist_canonical": tx.canonicalize("primary_artist"),
        "title_canonical": tx.canonicalize("track_name"),
    })
