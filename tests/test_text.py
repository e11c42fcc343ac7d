"""Scalar cases of the text expressions, run as Spark column expressions."""

import pytest

from tunestack.functions import text as tx

# Made-up artist and title spellings that exercise each normalisation rule.
CANON = [
    ("Beyoncé", "beyonce"),
    ("Beyoncé", "beyonce"),
    ("Straße", "strasse"),
    ("Æon Øst Œuvre", "aeon ost oeuvre"),
    ("Song (Feat. X) (Live)", "song live"),
    ("Song [feat. X]", "song feat x"),
    ("Song - Remastered 2011", "song"),
    ("Song – Remix", "song"),
    ("Song - 2011 Remaster", "song 2011 remaster"),
    ("Song - Mixed Feelings", "song"),
    ("Re-edit", "re"),
    ("Don't Stop", "don t stop"),
    ("!!!", ""),
    (None, ""),
    ("Кино", "кино"),
    ("  Double  Space ", "double space"),
    ("NA", "na"),
]


@pytest.mark.parametrize("raw,expected", CANON)
def test_canonicalize(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(tx.canonicalize("v")).first()[0] == expected


SAFE = [("AC/DC", "Unknown", "ACDC"), ("Why? : Live", "Unknown", "Why  Live"), ("???", "Unknown", "Unknown"),
        ("..", "Unknown", "Unknown"), (" Café ", "X", "Cafe"), (None, "Fallback", "Fallback")]


@pytest.mark.parametrize("raw,fallback,expected", SAFE)
def test_safe_path_component(spark, raw, fallback, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(tx.safe_path_component("v", fallback)).first()[0] == expected


def test_primary_artist_and_playlist_names(spark):
    df = spark.createDataFrame([("Ann ; Bo", "Road_Trip_v1.2.csv"), ("Ann, Bo", "Liked_Songs.csv"),
                                (";Bo", "Your_Top_Songs_2024.csv"), (None, "your_top_songs_2024.csv")],
                               "a string, f string")
    rows = df.select(tx.primary_artist("a"), tx.playlist_name("f"), tx.is_liked("f"), tx.is_top_songs("f")).collect()
    assert [tuple(r) for r in rows] == [
        ("Ann", "Road Trip v1.2", False, False), ("Ann, Bo", "Liked Songs", True, False),
        ("", "Your Top Songs 2024", False, True), ("", "your top songs 2024", False, False)]


def test_paths_and_durations(spark):
    df = spark.createDataFrame([("Artist/Album/03 - Title.MP3", 215.4995), (".DS_Store", 0.0), ("x.flac", None),
                                ("a/b/c.tar.gz", 0.0005)], "p string, s double")
    rows = df.select(tx.file_stem("p"), tx.file_suffix("p"), tx.parent_name("p"), tx.parent_path("p"),
                     tx.duration_ms("s")).collect()
    assert [tuple(r) for r in rows] == [
        ("03 - Title", "mp3", "Album", "Artist/Album", 215500), (".DS_Store", "", "Music", "", None),
        ("x", "flac", "Music", "", None), ("c.tar", "gz", "b", "a/b", 0)]


def test_device_path(spark):
    df = spark.createDataFrame([("\\\\Music\\A\\b.mp3",), ("music/x.mp3",), ("A/B.mp3",)], "p string")
    assert [r[0] for r in df.select(tx.device_path("p")).collect()] == [
        "../Music/A/b.mp3", "../Music/x.mp3", "../Music/A/B.mp3"]
