"""File round trips: CSV reports, device playlists, CSV exports, stored tables."""

import csv
import datetime as dt
import os

import duckdb

from tests.conftest import data_dir
from tunestack.plans import jobs
from tunestack.sinks import files as sink


def test_report_is_one_ordered_csv_with_header(spark, scratch_dir):
    folder = data_dir("sf0.001")
    report = jobs.shopping_list(spark, folder)
    path = sink.write_report(report, scratch_dir, "shopping_list", "2026-01-02-03-04-05", single_file=True)
    assert path.endswith("shopping_list_2026-01-02-03-04-05.csv")
    with open(path, newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == report.columns
    assert [r[0] for r in rows[1:]] == [r.Artist for r in report.collect()]
    assert sink.write_report(report.limit(0), scratch_dir, "empty") is None
    assert not os.path.exists(os.path.join(scratch_dir, "empty.csv"))


def _csv_value(v):
    if v is None:
        return ""
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    if isinstance(v, int):
        return str(v)
    return '"' + str(v).replace('"', '""') + '"'
