"""Tables that are replaced and merged into while others read them. The rows are made up for the tests."""

import datetime as dt
import os

import pytest

from tests.conftest import data_dir
from tunestack.plans import jobs


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_jobs_run_twice_into_one_folder(spark, scratch_dir):
    folder = data_dir("sf0.001")
    for job in (jobs.library_index_build, jobs.library_index_upsert, jobs.ingest_plan):
        assert rows(job(spark, folder, scratch_dir)) == rows(job(spark, folder, scratch_dir))
    assert [n for n in os.listdir(scratch_dir) if n.endswith(".csv")] == ["library_index.csv"]
