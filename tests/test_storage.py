from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from curbflow.sources.feeds import FORMAT_OPTIONS, WORD_EVENTS
from curbflow.sources.sinks import FolderSink, SnapshotSink
from curbflow.sources.versioned import KeyedTable, VersionedTable, read_table
from curbflow.storage import get_shared_root
from curbflow.streaming.run import run_to_completion
from curbflow.streaming.words import start_block_list
from tests.comparing import assert_same_rows


def make_totals_df(spark, *rows: tuple):
    return spark.createDataFrame(
        pa.table(dict(zip(("key", "total"), zip(*rows)))), "key long, total long"
    )


@pytest.mark.parametrize(
    ("rule", "merged"), [("latest", 4), ("greatest", 10), ("sum", 16)]
)
def test_keyed_table_appends_changes_idempotently(spark, tmp_path, rule, merged):
    table = KeyedTable(spark, tmp_path, ["key"], rule)
    table.append(make_totals_df(spark, (1, 1), (2, 5), (None, 2)), 0)
    (first_part,) = table.latest().parts
    for _ in range(2):
        table.append(make_totals_df(spark, (None, 10)), 1)
    table.append(make_totals_df(spark, (None, 4)), 2)

    assert table.latest().parts[0] == first_part
    assert_same_rows(read_table(spark, tmp_path), [(1, 1), (2, 5), (None, merged)])
    assert_same_rows(
        table.matching(make_totals_df(spark, (None, 0), (2, 0)), ["key"]),
        [(2, 5), (None, merged)],
    )


def test_compacts_small_parts_without_restoring_deleted_keys(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.append(
        spark.range(50_000).select(
            F.col("id").alias("key"), F.xxhash64("id").alias("total")
        ),
        0,
    )
    (large_part,) = table.latest().parts
    for version in range(1, 12):
        table.append(
            make_totals_df(spark, (0, version)),
            version,
            removed=make_totals_df(spark, (0, 0), (version, 0)),
        )
    assert table.latest().parts[0] == large_part and len(table.latest().parts) < 7
    assert_same_rows(table.read().filter("key < 12"), [(0, 11)])


def test_read_ignores_uncommitted_batch_files(spark, tmp_path):
    sink = FolderSink(spark, tmp_path)
    sink(spark.range(1), 0)
    spark.range(1, 3).write.parquet(str(tmp_path / "batch=1"))
    assert_same_rows(sink.read(), [(0,)])
    for _ in range(2):
        sink(spark.range(1, 4), 1)
    assert_same_rows(sink.read(), spark.range(4))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(3), 0)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).filter(F.assert_true(F.col("id") < 90).isNull()), 1
        )
    assert table.read().count() == 3
    table.replace(spark.range(5), 1)
    assert table.read().count() == 5


def test_writer_deletes_only_its_own_outdated_versions(spark, tmp_path):
    VersionedTable(spark, tmp_path).replace(spark.range(1), 0)
    table = VersionedTable(spark, tmp_path)
    for version in range(1, 5):
        table.replace(spark.range(version), version)
    assert sorted(
        part_dir.name.split("-")[0] for part_dir in (tmp_path / "data").iterdir()
    ) == ["0", "3", "4"]
    assert table.outdated() == [
        str(*tmp_path.glob("data/0-*")),
        str(tmp_path / "versions" / f"{0:012d}.json"),
    ]


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_strings_round_trip_in_every_format(spark, awkward_dir, tmp_path, file_format):
    words_df = WORD_EVENTS.table(spark, awkward_dir)
    FolderSink(spark, tmp_path, file_format)(words_df, 0)
    assert_same_rows(WORD_EVENTS.read(spark, tmp_path, file_format), words_df)


@pytest.mark.parametrize("kind", [FolderSink, SnapshotSink])
def test_job_with_new_checkpoint_cannot_reuse_existing_output(
    spark, awkward_dir, tmp_path, kind
):
    run_to_completion(
        start_block_list,
        WORD_EVENTS.stream(spark, awkward_dir),
        sink=kind(spark, tmp_path),
    )
    with pytest.raises(PySparkException, match="another job's output"):
        run_to_completion(
            start_block_list,
            WORD_EVENTS.stream(spark, awkward_dir),
            sink=kind(spark, tmp_path),
        )


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_root(make_fake_session({"spark.checkpoint.dir": "/shared/jobs"}))
        == "/shared/jobs"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session({}))
