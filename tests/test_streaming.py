"""Streaming jobs reach the same result whatever the batches, and wherever they are stopped."""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from shelfcast.queries import streams_sql
from shelfcast.sources import files, published, schemas
from shelfcast.sources.tables import Tables
from shelfcast.streaming.actuals import BandAlerts, ErrorMonitor, WeekdayForecasts
from shelfcast.streaming.feed import SeenDaysBitmap, replay_as_stream
from shelfcast.streaming.reports import (
    NextDayFeatures,
    StandingReports,
    StoreDailyUnits,
)
from shelfcast.streaming.uploads import UploadIntake
from tests.compare import assert_same_rows, run_sql
from tests.frames import create_df

# Per job: its feed, the tables at rest that it needs, and what it must hold in the end.
JOBS = {
    StandingReports: (Tables.reports, [], streams_sql.STREAM_REPORT_UPSERT),
    StoreDailyUnits: (Tables.reports, [], streams_sql.STREAM_STORE_DAILY_UNITS),
    NextDayFeatures: (
        Tables.reports,
        [Tables.raw_daily],
        streams_sql.STREAM_NEXT_DAY_FEATURES,
    ),
    WeekdayForecasts: (Tables.raw_daily, [], streams_sql.STREAM_WEEKDAY_FORECAST),
    ErrorMonitor: (
        Tables.raw_daily,
        [Tables.forecast_log],
        streams_sql.STREAM_ERROR_MONITOR,
    ),
    BandAlerts: (
        Tables.raw_daily,
        [Tables.sample_paths],
        streams_sql.STREAM_BAND_ALERTS,
    ),
    UploadIntake: (Tables.uploads, [], streams_sql.STREAM_UPLOAD_INGEST),
}


@pytest.fixture(scope="module")
def survivors(spark, odd_tables, tmp_path_factory):
    """Each job after it died once at every write of its second batch, with the number of its deaths."""
    tables = Tables(spark, odd_tables)
    write_text = files.write_text
    died_at = set()

    def die_before_marking(session, path: str, text: str) -> None:
        table, version, name = path.rsplit("/", 2)
        if (
            name == published.COMMIT_MARKER
            and version.endswith("-batch1")
            and table not in died_at
        ):
            died_at.add(table)
            raise OSError("power cut")
        write_text(session, path, text)

    def run_to_the_end(job_class, folder: str):
        feed, at_rest, _ = JOBS[job_class]
        stream = replay_as_stream(feed(tables), f"{folder}/landing", batches=2)
        for deaths in range(5):
            job = job_class(spark, folder, *(read(tables) for read in at_rest))
            try:
                job.drain(stream)
                return job, deaths
            except StreamingQueryException as error:
                assert "power cut" in str(error)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(files, "write_text", die_before_marking)
        return {
            job: pool.submit(
                run_to_the_end, job, str(tmp_path_factory.mktemp(job.__name__))
            )
            for job in JOBS
        }


@pytest.mark.parametrize("job_class", JOBS)
def test_nothing_is_lost_or_counted_twice(survivors, odd_tables, job_class):
    job, deaths = survivors[job_class].result()
    assert deaths > 0
    assert_same_rows(job.result(), run_sql(odd_tables, JOBS[job_class][2]))


def test_an_upload_delivered_twice_in_one_batch_is_taken_once(spark, tmp_path):
    upload = (
        1,
        "matrix",
        "m.csv",
        f"{','.join(schemas.IDENTIFIERS)},d_1\na,tea,hot,drinks,CA_1,CA,4\nbroken",
    )
    job = UploadIntake(spark, str(tmp_path))
    job.apply(create_df(spark, [upload, upload], schemas.UPLOADS_SCHEMA), "batch0")
    assert job.result().select("good_lines", "bad_lines", "units").collect() == [
        (1, 1, 4)
    ]
    assert job.cells.read().count() == job.quarantine.read().count() == 1


def test_seen_days_tell_every_day_apart_also_before_1970(spark, tmp_path):
    def rows(numbers):
        return create_df(
            spark,
            [("a", datetime.date(1970, 1, 1) + datetime.timedelta(n)) for n in numbers],
            layout,
        )

    layout = "id string, date date"
    seen = SeenDaysBitmap(spark, str(tmp_path))
    seen.record(seen.unseen(rows(range(-130, 130, 3))), "first")
    seen.record(seen.unseen(rows(range(-129, 130, 3))), "second")
    assert_same_rows(
        seen.unseen(rows(range(-130, 130))).select("id", "date"),
        rows(range(-128, 130, 3)),
    )
