"""Query plans for text messages sent from taxi terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators import words
from curbflow.operators.combine import union_with_label
from curbflow.sources.feeds import CONTROL_WORDS, WORD_EVENTS
from curbflow.sources.sinks import FolderSink, SnapshotSink, UpsertSink
from curbflow.storage import new_scratch_path
from curbflow.streaming import words as jobs
from curbflow.streaming.run import run_single_batch


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that start with an uppercase D."""
    return words.filter_by_prefix(WORD_EVENTS.table(spark, data_dir), "D").select(
        "msg_id", "word"
    )


FILTER_PREFIX_SQL = "SELECT msg_id, word FROM word_events WHERE starts_with(word, 'D')"


def filter_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages longer than three UTF-16 code units."""
    return words.filter_longer_than(WORD_EVENTS.table(spark, data_dir), 3).select(
        "msg_id", "word", "unit_cnt"
    )


FILTER_LENGTH_SQL = r"""
SELECT msg_id, word, length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INTEGER AS unit_cnt
FROM word_events WHERE unit_cnt > 3"""


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message on commas and return one row per token."""
    return words.pieces(WORD_EVENTS.table(spark, data_dir))


SPLIT_WORDS_SQL = """
SELECT msg_id, piece_no::INTEGER AS piece_no, piece
FROM (SELECT msg_id, word, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
      FROM (SELECT *, string_split(word, ',') AS pieces FROM word_events))
QUALIFY word = '' OR piece_no <= max(piece_no) FILTER (piece <> '') OVER (PARTITION BY msg_id)"""


def cast_int_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each message to a 32-bit integer and return its status and value. Failed rows are also quarantined."""
    converted_df = words.convert_or_quarantine(
        WORD_EVENTS.table(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return converted_df.select("msg_id", "status", "int_value")


CAST_INT_COLUMN_SQL = """
SELECT msg_id,
       CASE WHEN word IS NULL THEN 'missing' WHEN NOT regexp_full_match(word, '[+-]?[0-9]+') THEN 'not_integer'
            WHEN TRY_CAST(word AS INTEGER) IS NULL THEN 'out_of_range' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN TRY_CAST(word AS INTEGER) END AS int_value
FROM word_events"""


def inline_block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the message stream with a static blocklist of ZORP and VEXU."""
    sink = FolderSink(spark)
    run_single_batch(
        jobs.start_block_list,
        WORD_EVENTS.stream(spark, data_dir),
        sink=sink,
        blocked=["ZORP", "VEXU"],
    )
    return sink.read()


INLINE_BLOCK_LIST_SQL = (
    "SELECT msg_id, word FROM word_events WHERE word NOT IN ('ZORP', 'VEXU')"
)


def control_stream_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed messages whose word was not yet blocked by the control stream when they arrived."""
    sink = FolderSink(spark)
    message_stream = WORD_EVENTS.stream(spark, data_dir)
    control_stream = CONTROL_WORDS.stream(spark, data_dir)
    run_single_batch(
        jobs.start_control_filter, message_stream, control_stream, sink=sink
    )
    return sink.read()


CONTROL_STREAM_FILTER_SQL = """
SELECT msg_id, taxi_id, word FROM word_events w
WHERE word IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM control_words c WHERE c.word = w.word AND c.arrived_at <= w.arrived_at)"""


def side_output_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word stream to a main sink and a prefixed copy to a side sink, and return their tagged union."""
    main_sink = FolderSink(spark)
    side_sink = FolderSink(spark)
    run_single_batch(
        jobs.start_side_output,
        WORD_EVENTS.stream(spark, data_dir),
        sink=main_sink,
        side_sink=side_sink,
    )
    return union_with_label("tag", {"main": main_sink.read(), "side": side_sink.read()})


SIDE_OUTPUT_SPLIT_SQL = """
SELECT 'main' AS tag, msg_id, word AS payload FROM word_events
UNION ALL SELECT 'side', msg_id, 'sideout-' || coalesce(word, 'null') FROM word_events"""


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each taxi's streamed messages in arrival order."""
    sink = UpsertSink(spark, ["taxi_id"])
    run_single_batch(
        jobs.start_joined_texts, WORD_EVENTS.stream(spark, data_dir), sink=sink
    )
    return sink.read()


ROLLING_REDUCE_SQL = """
SELECT taxi_id, string_agg(word, '' ORDER BY arrived_at, msg_id) AS joined_text, count(*) AS word_cnt,
       last(msg_id ORDER BY arrived_at, msg_id) AS last_msg_id
FROM word_events WHERE word IS NOT NULL GROUP BY taxi_id"""


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.5% of the stream, with approximate counts."""
    sink = SnapshotSink(spark)
    run_single_batch(
        jobs.start_frequent_words, WORD_EVENTS.stream(spark, data_dir), sink=sink
    )
    return sink.read()
