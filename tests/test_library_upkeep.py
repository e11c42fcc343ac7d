"""Coverage by day, the layout of existing files, device capacity and keys across scripts, against plain Python."""

import collections
import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from tunestack.functions import text as tx
from tunestack.operators import capacity, history, layout, matching, reports
from tunestack.plans import jobs
from tunestack.sources import tables

from . import pyref
from .conftest import data_dir
from .test_names_and_order import FILE, entries, index

TOTALS = ["Library_Tracks", "Matched", "Missing", "Unique_Missing", "Orphans"]


@pytest.mark.parametrize("name, picked", [("sf0.001", (0, 5, 11, -1)), ("odd", (8, -1))])
def test_history_equals_each_day_counted_afresh(spark, name, picked):
    folder = data_dir(name)
    days = sorted(jobs.coverage_history(spark, folder).collect(), key=lambda r: r.day)
    observed = tables.library_changes(spark, folder).select(F.date_format("observed_at", "yyyy-MM-dd")).distinct().collect()
    assert [str(r.day) for r in days] == sorted(r[0] for r in observed if r[0])
    entries_ = jobs.entries_of(spark, folder).checkpoint()
    for row in (days[i] for i in picked):
        end = dt.datetime.combine(row.day, dt.time.max, dt.timezone.utc)
        held = jobs.upserted_index_of(spark, folder, end).checkpoint()
        fresh = reports.coverage_summary(matching.playlist_matches(entries_, held), held, entries_).first()
        assert [row[c] for c in TOTALS] == [fresh[c] for c in TOTALS], row.day


def test_history_of_one_file(spark):
    """A file comes twice on one day, is rewritten with another length, goes and comes back."""
    def event(n, day, kind, length, hour=1):
        return (n, kind, dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc), "a.mp3", 1, None,
                [("TPE1", ["Ann"]), ("TIT2", ["Rain"])], length, None)

    feed = spark.createDataFrame(
        [event(2, 1, "upsert", 1.0, 23), event(1, 1, "upsert", 99.0), event(3, 2, "upsert", 50.0), event(3, 2, "upsert", 50.0),
         event(4, 3, "delete", None), event(6, 5, "upsert", None), event(5, 4, "other", None)],
        "change_id long, kind string, observed_at timestamp, " + FILE)
    wanted = entries(spark, [("a.csv", 1, "Rain", "Ann", None, 1000), ("b.csv", 1, "Rain", "Ann", None, 1000)])
    none = spark.createDataFrame([], FILE)
    found = history.coverage_history(wanted, none, feed).orderBy("day").collect()
    assert [(r.day.day, *[r[c] for c in TOTALS]) for r in found] == [
        (1, 1, 2, 0, 0, 0), (2, 1, 0, 2, 1, 0), (3, 0, 0, 2, 1, 0), (4, 0, 0, 2, 1, 0), (5, 1, 2, 0, 0, 0)]
    assert history.coverage_history(wanted, none, feed.limit(0)).count() == 0


def planned(files):
    """The layout plan of (path, tags, read_error) rows, decided one file after another."""
    places, first = {}, {}
    for path, tags, error in files:
        values = [next((v for v in (pyref.tag(tags, a), pyref.tag(tags, b)) if v is not None), "").strip()
                  for a, b in (("TPE1", "artist"), ("TALB", "album"), ("TIT2", "title"))]
        name = path.split("/")[-1]
        if error is not None or not all(values):
            places[path] = ("unreadable" if error is not None else "missing_tags", None)
            continue
        place = "/".join(map(pyref.safe, values, ("Unknown Artist", "Unknown Album", pyref.stem(name)))) + "." + pyref.suffix(name)
        places[path] = (None, place)
    held = {path for path, *_ in files}
    for path in sorted(places):
        status, place = places[path]
        if status is None:
            status = "in_place" if place == path else "taken" if place in held else "clash" if place in first else "move"
            first.setdefault(place, path)
            places[path] = (status, place)
    return places


def test_layout_plan(spark):
    files = tables.library_files(spark, data_dir("odd"))
    rows = [(r.file_path, r.tags, r.read_error) for r in files.collect()]
    expected = {p: v for p, v in planned([r for r in rows if pyref.suffix(r[0].split("/")[-1]) in tx.AUDIO_SUFFIXES]).items()}
    found = layout.relayout_plan(files).collect()
    assert len(found) == len(expected)
    assert {r.file_path: (r.status, r.destination) for r in found} == expected


def test_layout_plan_never_overwrites(spark):
    def file(path, artist="Ann", album="One", title="Rain", error=None):
        return (path, 1, None, [("TPE1", [artist]), ("TALB", [album]), ("TIT2", [title])], 1.0, error)

    files = spark.createDataFrame([
        file("b.MP3"), file("a.mp3"), file("c.mp3", title="Sun"), file("Ann/One/Sun.mp3", title="Fog"), file("d.mp3", title="???"),
        file("e.mp3", album="  "), file("f.mp3", error="cut off"), file("ann/One/Rain.mp3"), file("g.txt"),
        file("Ann/One/Hail.mp3", title="Hail"), file("h.mp3", title="Hail")], FILE)
    plan = layout.relayout_plan(files).collect()
    assert {r.file_path: r.status for r in plan} == {
        "b.MP3": "clash", "a.mp3": "move", "c.mp3": "taken", "Ann/One/Sun.mp3": "move", "d.mp3": "move", "e.mp3": "missing_tags",
        "f.mp3": "unreadable", "ann/One/Rain.mp3": "clash", "Ann/One/Hail.mp3": "in_place", "h.mp3": "taken"}
    moves = {r.file_path: r.destination for r in plan if r.status == "move"}
    moved = [(moves.get(r.file_path, r.file_path), *r[1:]) for r in files.collect()]
    assert len({r[0] for r in moved}) == len(moved)
    again = {r.file_path: r.status for r in layout.relayout_plan(spark.createDataFrame(moved, FILE)).collect()}
    assert all(again[d] == "in_place" for d in moves.values())


@pytest.mark.parametrize("text, latin", [
    ("Ночной Трамвай", "nochnoi tramvai"), ("Щёлк-ЩЁЛК", "shchiolk shchiolk"), ("объём", "ob iom"), ("Ψυχή μου", "psukhe mou"),
    ("ΌΣΟΣ ὅσος", "osos osos"), ("Été (feat. Иван) x", "ete x"), ("ўсё", "ўsio"), ("Rain", "rain"), (None, "")])
def test_letters_spelled_in_latin(spark, text, latin):
    both = [text and unicodedata.normalize(form, text) for form in ("NFC", "NFD")]
    rows = spark.createDataFrame([(t,) for t in both], "c string").withColumn("l", tx.latin_letters("c"))
    assert [r[0] for r in rows.select(tx.canonicalize("l")).collect()] == [latin, latin]
