"""A new round of changes, downloads and exports, and playlists for files without one."""

import pytest
from tests.test_names_and_order import entries, index
from tunestack.operators import  reports, suggestions


def test_playlists_for_files_without_one(spark):
    listed = entries(spark, [("A.csv", 1, "X", "Ann", None, 1), ("A.csv", 2, "Y", "Bob", None, 1), ("B.csv", 1, "X", "Ann", None, 1),
                             ("C.csv", 1, "X", "ANN", None, 1), ("C.csv", 2, "X", "Ann", None, 1), ("C.csv", 3, "Z", "Bob", None, 1),
                             ("D.csv", 1, "X", "Ann", None, 1), ("E.csv", 1, "!", "?", None, 1)])
    owned = index(spark, [("Ann/One/New.mp3", 1.0), ("Ann/One/X.mp3", 1.0), ("Cat/One/New.mp3", 1.0), ("???/One/New.mp3", 1.0)])
    rows = sorted(map(tuple, suggestions.playlists_for_orphans(owned, listed).collect()))
    assert rows == [("Ann/One/New.mp3", 1, "B", 1, 1.0), ("Ann/One/New.mp3", 2, "D", 1, 1.0), ("Ann/One/New.mp3", 3, "C", 2, 2 / 3)]
