"""Change-feed merge on hand-made events, against a plain-Python replay."""

import datetime as dt

from tunestack import schemas
from tunestack.operators import changes


def ts(day, hour=0):
    return dt.datetime(2026, 12, day, hour)


def test_merge_applies_the_newest_event_per_path(spark):
    # Made-up library scan and change feed covering late, repeated, redelivered
    # and unknown events.
    scan = [("a.mp3", 1, ts(1), None, 100.0, None), ("b.mp3", 2, ts(1), None, 100.0, None),
            ("c.mp3", 3, ts(1), None, 100.0, None)]
    events = [
        (1, "a.mp3", "upsert", ts(10), 11, ts(10), None, 110.0, None),
        (2, "a.mp3", "delete", ts(12), None, None, None, None, None),
        (3, "a.mp3", "upsert", ts(11), 12, ts(11), None, 120.0, None),   # late: older than the delete
        (4, "b.mp3", "delete", ts(10), None, None, None, None, None),
        (5, "b.mp3", "upsert", ts(13), 22, ts(13), None, 220.0, None),   # re-added
        (5, "b.mp3", "upsert", ts(13), 22, ts(13), None, 220.0, None),   # redelivered
        (6, "gone.mp3", "delete", ts(10), None, None, None, None, None),  # unknown path
        (7, "new.mp3", "upsert", ts(14), 7, ts(14), None, 70.0, None),
        (8, "c.mp3", "rename", ts(15), 99, ts(15), None, 1.0, None),     # unknown kind
    ]
    files = spark.createDataFrame(scan, schemas.LIBRARY_FILES)
    feed = spark.createDataFrame(events, schemas.LIBRARY_CHANGES)
    state = {p: (size, length) for p, size, _, _, length, _ in scan}
    last = {}
    for cid, path, kind, seen, size, _, _, length, _ in events:
        if kind in ("upsert", "delete") and (path not in last or (seen, cid) > last[path][0]):
            last[path] = ((seen, cid), kind, size, length)
    for path, (_, kind, size, length) in last.items():
        if kind == "delete":
            state.pop(path, None)
        else:
            state[path] = (size, length)
    got = {r.file_path: (r.size_bytes, r.length_s) for r in changes.merge_changes(files, feed).collect()}
    assert got == state == {"b.mp3": (22, 220.0), "c.mp3": (3, 100.0), "new.mp3": (7, 70.0)}
    early = {r.file_path for r in changes.merge_changes(files, feed, ts(11, 12)).collect()}
    assert early == {"a.mp3", "c.mp3"}
    actions = {r.file_path: r.action for r in changes.reindex_candidates(files, feed).collect()}
    assert actions == {"a.mp3": "remove", "b.mp3": "rescan", "new.mp3": "add"}
    assert changes.clean_changes(feed).count() == 8
