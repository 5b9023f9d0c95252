from __future__ import annotations

import gzip

import pytest

from curbflow.sources.feeds import RIDE_EVENTS
from curbflow.streaming.archive import read_archive, start_archive
from curbflow.streaming.run import JobRun
from tests.comparing import assert_same_rows
from tests.landing import land
from tests.rows import start


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_text_archive_is_compressed_and_round_trips(spark, tmp_path, file_format):
    land(
        tmp_path,
        RIDE_EVENTS,
        (start(ride_id, minute=ride_id) for ride_id in range(2000)),
    )
    input_dir = tmp_path / RIDE_EVENTS.name
    path = tmp_path / "archive"
    events = RIDE_EVENTS.follow(spark, input_dir)
    start_archive(
        events, path=str(path), run=JobRun(spark, every=None), file_format=file_format
    ).awaitTermination()

    compressed = b"".join(
        file.read_bytes() for file in path.glob("event_date=*/part-*")
    )
    text = gzip.decompress(compressed)
    assert text.count(b"\n") == 2000
    assert len(compressed) < len(text) / 4
    assert_same_rows(
        read_archive(spark, str(path), file_format).drop("event_date"),
        RIDE_EVENTS.read(spark, input_dir),
    )
