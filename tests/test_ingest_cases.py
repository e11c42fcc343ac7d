"""Ingest planning on small hand-made folders, against sequential decisions."""

import datetime as dt
import os
import tempfile

from tests.test_brute_force import sequential_plan
from tunestack import schemas
from tunestack.plans import jobs


def _tags(artist=None, title=None, album=None):
    out = []
    for name, v in (("TPE1", artist), ("TIT2", title), ("TALB", album)):
        if v is not None:
            out.append({"name": name, "values": [v]})
    return out


def _write(spark, folder, staged, library, exports):
    t = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(s, 1, t, tags, 200.0, err) for s, tags, err in staged],
                          schemas.STAGED_FILES).write.parquet(os.path.join(folder, "staged_files.parquet"))
    spark.createDataFrame([(p, 1, t, None, None, None) for p in library],
                          schemas.LIBRARY_FILES).write.parquet(os.path.join(folder, "library_files.parquet"))
    spark.createDataFrame([(f, t, 1, ["Track Name"]) for f in exports],
                          schemas.PLAYLIST_EXPORTS).write.parquet(os.path.join(folder, "playlist_exports.parquet"))


def test_order_dependent_collisions(spark):
    # Made-up staging folder: titles that only collide after cleaning
    # ('A/B' is stored as 'AB' but tested as 'a b'), same-title copies in
    # several formats, drop boxes, vanished and unreadable files.
    folder = tempfile.mkdtemp(prefix="ingest-case-")
    staged = [
        ("Art/Alb/01.mp3", _tags("Art", "A/B", "Alb"), None),
        ("Art/Alb/02.mp3", _tags("Art", "AB", "Alb"), None),
        ("Art/Alb/03.mp3", _tags("Art", "A B", "Alb"), None),
        ("Art/Alb/04.flac", _tags("Art", "A B", "Alb"), None),
        ("Art/Alb/05.mp3", _tags("Art", "a  b!", "Alb"), None),
        ("Art/Alb/06.ogg", _tags("Art", "Song", "Alb"), None),
        ("Art/Alb/07.mp3", _tags("Art", "Song (1)", "Alb"), None),
        ("Art/Alb/08.mp3", _tags("Art", "Song", "Alb"), None),
        ("To Playlist/Road Trip/x/Song.mp3", _tags("Art", "Song", "Alb"), None),
        ("To Playlist/Road Trip/New.mp3", _tags(None, None, None), None),
        ("To Playlist/Nowhere/Other.mp3", _tags("Zed", "Other", "Z"), None),
        ("Loose.mp3", _tags(None, "Loose", None), None),
        ("Gone.mp3", None, "FILE_NOT_FOUND"),
        ("Bad/Bad/bad.wav", None, "cannot read header"),
        ("cover.jpg", None, None),
        ("Art/Alb/Existing.MP3", _tags(None, None, None), None),
        ("Art/Alb/Twice.m4a", _tags("  Art ", "Twice", " Alb "), None),
        ("Art/Alb/Twice (1).m4a", _tags("Art", "Twice", "Alb"), None),
    ]
    library = ["Art/Alb/Existing.mp3", "Art/Alb/existing.jpg", "Other/Place/Song.mp3"]
    exports = ["Road_Trip.csv", "README.txt"]
    _write(spark, folder, staged, library, exports)
    expected = sequential_plan(folder)
    got = {r.source: (r.status, r.playlist_target, r.reason) for r in jobs.ingest_plan(spark, folder).collect()}
    assert got == expected
    statuses = {s for s, _, _ in expected.values()}
    assert {"moved", "skipped_exists", "skipped_duplicate_title", "skipped_unknown_album",
            "skipped_missing_source", "error_read"} <= statuses
