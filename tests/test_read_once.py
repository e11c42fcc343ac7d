"""Jobs that read a table several times work out its keys once, and store them."""

import pytest

from tests.conftest import data_dir
from tunestack.operators.graph import edit_candidates
from tunestack.plans import jobs

NAMES = [
    "best_match_m3u8_lines",
    "top_tracks",
    "track_entities",
    "playlist_reexport_refresh",
    "playlist_similarity_approx",
    "device_sync_plan",
    "device_playlist_export",
    "tolerance_sweep",
    "top_artists",
]


@pytest.mark.parametrize("name", NAMES)
def test_result_is_read_from_stored_keys(spark, name):
    found = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert not [f for f in found.inputFiles() if "/playlist_rows.parquet" in f or "/export_files.parquet" in f]


def test_pieces_of_titles_are_not_sent_to_every_task(spark, capsys):
    titles = spark.createDataFrame([("a", "summer"), ("a", "simmer"), ("a", "winter")], "grp string, s string")
    edit_candidates(titles, titles, 2).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
