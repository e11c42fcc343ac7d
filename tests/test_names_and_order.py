"""Hand-made cases: line breaks in names, null headers and titles, reports in one second, one hot track."""

import datetime as dt
import os

from tunestack.functions import text as tx
from tunestack.operators import catalog, matching, reports
from tunestack.sinks import files as sink


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "c string").select(column).first()[0]


def test_line_breaks_in_names(spark):
    path = "An\nArtist/A\nSong.MP3"
    assert one(spark, path, tx.file_suffix("c")) == "mp3"
    assert one(spark, path, tx.file_stem("c")) == "A\nSong"
    assert one(spark, path, tx.parent_path("c")) == "An\nArtist"
    assert one(spark, "Song (feat. A\nB) x", tx.canonicalize("c")) == "song x"


def test_reports_of_one_second_keep_each_other(spark, scratch_dir):
    when = sink.stamp(dt.datetime(2026, 1, 2, 3, 4, 5))
    first = sink.write_report(spark.range(3), scratch_dir, "list", when)
    second = sink.write_report(spark.range(5), scratch_dir, "list", when)
    assert os.path.basename(first) == "list_2026-01-02-03-04-05.csv" and first != second
    assert [spark.read.csv(p, header=True).count() for p in (first, second)] == [3, 5]


ENTRY = "source_file string, row_ord long, track_uri string, track_name string, artist_names string, " \
        "album_name string, duration_ms long, position long, added_at timestamp"
FILE = "file_path string, size_bytes long, modified_at timestamp, " \
       "tags array<struct<name: string, values: array<string>>>, length_s double, read_error string"


def entries(spark, rows):
    """Rows of (playlist file, row, title, artist, album, milliseconds), made up for the tests."""
    return catalog.playlist_entries(spark.createDataFrame(
        [(f, n, None, t, a, al, ms, None, None) for f, n, t, a, al, ms in rows], ENTRY))


def index(spark, rows):
    """Files of (Artist/Album/Title.ext, seconds) with tags that say the same, made up for the tests."""
    def tags(path):
        artist, album, title = path.rsplit(".", 1)[0].split("/")
        return [("TPE1", [artist]), ("TALB", [album]), ("TIT2", [title])]
    return catalog.library_index(spark.createDataFrame([(p, 1, None, tags(p), s, None) for p, s in rows], FILE))


def test_shopping_list_values(spark):
    wanted = entries(spark, [
        ("Liked_Songs.csv", 1, "Here", "Ann", "One", 100_000),
        ("Road.csv", 1, "Gone", "Ann;Bob", "", 100_000),
        ("Road.csv", 2, None, "Zed", None, 5_000),
        ("Gym.csv", 7, "GONE", "ann", "Two", 100_500),
        ("Gym.csv", 8, "Here", "Ann", "One", 200_000),
    ])
    owned = index(spark, [("Ann/One/Here.mp3", 101.0), ("Ann/One/Here.flac", None)])
    rows = [tuple(r) for r in reports.shopping_list(reports.missing_groups(wanted, owned)).collect()]
    assert rows == [
        ("ann", "GONE", "Two", 100_500, 2, "Gym; Road", False, False),
        ("Ann", "Here", "One", 200_000, 1, "Gym", False, False),
        ("Zed", None, None, 5_000, 1, "Road", False, False),
    ]


def test_owned_durations_and_rankings(spark):
    wanted = entries(spark, [("a.csv", n, "Hit", "Ann", None, ms) for n, ms in enumerate(
        [96_999, 97_000, 103_000, 103_001, None, 200_500])] + [("b.csv", 1, "Gone", "Ann", None, None)])
    owned = index(spark, [("Ann/One/Hit.mp3", 100.0), ("Ann/Two/Hit.mp3", 203.5)])
    found = {(r.title_canonical, r.duration_ms): r.has_file for r in matching.owned_durations(wanted, owned).collect()}
    assert found == {("hit", 96_999): False, ("hit", 97_000): True, ("hit", 103_000): True, ("hit", 103_001): False,
                     ("hit", None): True, ("hit", 200_500): True, ("gone", None): False}
    assert [r.asDict() for r in reports.top_artists(wanted, owned).collect()] == [
        {"rank": 1, "artist_canonical": "ann", "entries": 7, "tracks": 2, "playlists": 2, "matched_entries": 4}]
    assert [(r.title_canonical, r.entries, r.owned) for r in reports.top_tracks(wanted, owned).collect()] == [
        ("hit", 6, True), ("gone", 1, False)]
    sweep = {r.tolerance_ms: (r.rows, r.matched_rows, r.unique_missing, r.entries_matched)
             for r in reports.tolerance_sweep(wanted, owned).collect()}
    assert sweep[3000] == (13, 5, 2, 4) and sweep[None] == (13, 12, 1, 6)
