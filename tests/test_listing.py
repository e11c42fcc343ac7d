"""Listing and tag reading round trips in a fresh folder."""

import os
import tempfile

from tunestack.functions.text import AUDIO_SUFFIXES
from tunestack.sources import listing


def _make_tree():
    root = tempfile.mkdtemp(prefix="library-")
    # Made-up library: nested folders, hidden and AppleDouble files, an empty file.
    files = {"A/B/01 Song.mp3": b"title=Song;artist=A", "A/B/cover.jpg": b"jpg", "A/._B.mp3": b"",
             "_Extras/Live.FLAC": b"title=Live", "top.ogg": b"broken", ".DS_Store": b"x",
             "Music/Deep/x.m4a": b"title=X"}
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return root, files


def fake_reader(data):
    # Made-up tag format for the test: 'key=value;key=value'.
    if data == b"broken":
        raise ValueError("not an audio file")
    if not data:
        return None, None
    pairs = [p.split("=", 1) for p in data.decode().split(";")]
    return [(k, [v]) for k, v in pairs], 10.0


def test_list_files_finds_every_file(spark):
    root, files = _make_tree()
    got = {r.file_path: r.size_bytes for r in listing.list_files(spark, root).collect()}
    assert got == {k: len(v) for k, v in files.items()}
    audio = {r.file_path for r in listing.list_files(spark, root, AUDIO_SUFFIXES).collect()}
    assert audio == {"A/B/01 Song.mp3", "A/._B.mp3", "_Extras/Live.FLAC", "top.ogg", "Music/Deep/x.m4a"}
    assert listing.list_files(spark, os.path.join(root, "missing")).count() == 0


def test_read_tags_turns_failures_into_values(spark):
    root, _ = _make_tree()
    found = listing.list_files(spark, root, AUDIO_SUFFIXES)
    listed = spark.createDataFrame(found.collect(), found.schema)
    os.remove(os.path.join(root, "Music/Deep/x.m4a"))
    rows = {r.file_path: r for r in listing.read_tags(listed, root, fake_reader).collect()}
    assert rows["top.ogg"].read_error == "not an audio file"
    assert rows["Music/Deep/x.m4a"].read_error == "FILE_NOT_FOUND"
    assert rows["A/._B.mp3"].tags is None and rows["A/._B.mp3"].read_error is None
    song = rows["A/B/01 Song.mp3"]
    assert [(t.name, t.values) for t in song.tags] == [("title", ["Song"]), ("artist", ["A"])]
    assert song.length_s == 10.0
