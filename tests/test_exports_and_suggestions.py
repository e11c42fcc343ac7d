"""Hand-made cases: exports as raw text, playlists exported again, planned moves, suggestions, device sync."""

import datetime as dt

import pytest

from tunestack.operators import catalog, changes, suggestions
from .test_names_and_order import FILE, entries, index

# Export texts made up for the tests, some of them damaged on purpose.
EXPORTS = {
    "good.csv": '﻿Track Name,"Artist Name(s)",Duration (ms),Added At,Position\r\n'
                '"Rain, ""again""\nand again",Ann;Bob,1000,2026-01-02T03:04:05Z,2\r\n'
                '\r\n'
                'NA,"",12.5,soon\r\n'
                ' Sun ,Zed,7,2026-01-02,',
    "header_only.csv": "Track Name,Artist Name(s)\n",
    "empty.csv": "",
    "blank.csv": "\n\r\n",
    "cut_off.csv": 'Track Name,Artist Name(s)\nRain,Ann\n"Sun,Zed\n',
    "long_row.csv": "Track Name\nRain\nSun,Zed\n",
    "upper.CSV": "Track Name\nRain\n",
}


def test_tracks_that_joined_or_left(spark):
    old = entries(spark, [("a.csv", 1, "Rain", "Ann", None, 1), ("a.csv", 2, "RAIN", "ann", None, 1), ("a.csv", 3, "Sun", "Bo", None, 1)])
    new = entries(spark, [("a.csv", 1, "Sun!", "Bo", None, 1), ("a.csv", 5, "Fog", "Cy", None, 1), ("a.csv", 4, "FOG", "Cy", None, 1)])
    assert sorted(tuple(r) for r in changes.playlist_changes(old, new).collect()) == [
        ("a.csv", "ann", "rain", "removed", "Ann", "Rain"), ("a.csv", "cy", "fog", "added", "Cy", "FOG")]
    assert changes.playlist_changes(new, new).count() == 0


def test_owned_versions(spark):
    wanted = entries(spark, [
        ("a.csv", 1, "Rain (Live)", "Ann", None, 100_000), ("b.csv", 1, "Rain (Live)", "Ann", None, None),
        ("a.csv", 2, "Sun", "Ann", None, 100_000), ("a.csv", 3, "(Live)", "Ann", None, 1)])
    owned = index(spark, [("Ann/One/Rain ft. Bob.mp3", 101.0), ("Ann;Cy/One/RÁIN.mp3", None), ("Ann/One/Sun.mp3", 100.0)])
    assert sorted(tuple(r) for r in suggestions.owned_versions(wanted, owned).collect()) == [
        ("ann", "rain live", "Ann/One/Rain ft. Bob.mp3", "Rain ft. Bob", 2, 1000),
        ("ann", "rain live", "Ann;Cy/One/RÁIN.mp3", "RÁIN", 2, None)]


def test_tag_repairs_take_the_most_votes(spark):
    files = spark.createDataFrame([("Ann/One/Rain.mp3", 1, None, [("TIT2", ["Rain"]), ("TPE1", ["Ann"])], 100.0, None)], FILE)
    wanted = entries(spark, [("a.csv", n, "Rain", "Ann", album, ms) for n, (album, ms) in enumerate([
        ("Two", 100_000), ("One", None), ("One ", 100_000), ("Two", 900_000), ("  ", 100_000), (None, 100_000)])])
    found = suggestions.tag_repairs(wanted, catalog.library_index(files), files).collect()
    assert [tuple(r) for r in found] == [("Ann/One/Rain.mp3", "album", "One", 1, 3)]
