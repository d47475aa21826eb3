"""Test that jobs enable concurrent file writers, so partitioned writes avoid sorts too large for memory."""

from __future__ import annotations

from shelfcast import session
from shelfcast.queries import job

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_job_enables_concurrent_file_writers_and_restores_config(spark):
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.unset(MAX_FILE_WRITERS_KEY)
    with job(unconfigured_session, "layout", None):
        assert int(unconfigured_session.conf.get(MAX_FILE_WRITERS_KEY)) > 1
    assert unconfigured_session.conf.get(MAX_FILE_WRITERS_KEY, None) is None
