"""Streaming jobs for text messages entered at taxi terminals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.operators.combine import union_with_label
from curbflow.operators.skew import join_lookup
from curbflow.operators.words import exclude_blocklisted
from curbflow.sources.sinks import Sink
from curbflow.storage import cached
from curbflow.streaming.custom import start_rolling_fold
from curbflow.streaming.in_step import start_aligned_inputs
from curbflow.streaming.run import JobRun

# The count error of a frequent-items sketch with m slots is at most this factor times the stream length, divided by m.
_SKETCH_ERROR_FACTOR = 3.5


def start_block_list(
    words: DataFrame, *, sink: Sink, run: JobRun, blocked: Sequence[str] = ()
) -> StreamingQuery:
    """Write the messages whose word is not on a static blocklist."""
    return run.start(exclude_blocklisted(words, blocked).select("msg_id", "word"), sink)


def start_control_filter(
    words: DataFrame, control: DataFrame, *, sink: Sink, run: JobRun
) -> StreamingQuery:
    """Write the messages that arrive before the control stream first blocks their word.

    A message is buffered until the control stream advances past it. If control messages are rare, send heartbeats
    (rows with a null word) on that stream, or declare it up to date. The blocklist is a table in the checkpoint.
    """
    blocklist_table = run.keyed_table("blocked_words", ["word"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.filter(F.isnotnull("word"))
        new_blocks_df = batch_df.filter(F.col("input") == "control").select(
            "word", F.col("arrived_at").alias("blocked_at")
        )
        blocks_df = union_with_label(
            "is_new",
            {
                True: new_blocks_df,
                False: blocklist_table.matching(batch_df, ["word"], like=new_blocks_df),
            },
        )
        first_blocks_df = blocks_df.groupBy("word").agg(
            F.min("blocked_at").alias("blocked_at"), F.min("is_new").alias("is_new")
        )
        with cached(first_blocks_df):
            joined_df = join_lookup(
                batch_df.filter(F.col("input") == "words"),
                first_blocks_df,
                ["word"],
                "left",
            )
            allowed_df = joined_df.filter(
                F.isnull("blocked_at") | (F.col("arrived_at") < F.col("blocked_at"))
            )
            sink(allowed_df.select("msg_id", "taxi_id", "word"), batch_id)
            blocklist_table.append(
                first_blocks_df.filter(F.col("is_new")).drop("is_new"), batch_id
            )

    return start_aligned_inputs(
        {"control": control, "words": words},
        process_batch,
        run=run,
        state=blocklist_table,
    )


def start_side_output(
    words: DataFrame,
    *,
    sink: Sink,
    side_sink: Sink,
    run: JobRun,
    prefix: str = "sideout-",
) -> StreamingQuery:
    """Write every message unchanged to ``sink`` and a prefixed copy to ``side_sink``. The input is read once."""
    prefixed_payload = F.concat(F.lit(prefix), F.coalesce("payload", F.lit("null")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            sink(batch_df, batch_id)
            side_sink(batch_df.withColumn("payload", prefixed_payload), batch_id)

    return run.start(
        words.select("msg_id", F.col("word").alias("payload")), process_batch
    )


def start_joined_texts(words: DataFrame, *, sink: Sink, run: JobRun) -> StreamingQuery:
    """Concatenate each sender's words in arrival order, and upsert the updated texts."""
    word_struct = _build_text_struct(
        F.col("word"), F.lit(1).cast("long"), F.col("msg_id")
    )
    return start_rolling_fold(
        words.filter(F.isnotnull("word")),
        "taxi_id",
        word_struct,
        _concat_texts,
        sink=sink,
        run=run,
    )


def start_frequent_words(
    words: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> StreamingQuery:
    """Write every word that accounts for at least ``min_share`` of the messages, using one fixed-size sketch.

    Counts are overestimated by at most ``max_error`` of all messages and never underestimated, so there are no
    false negatives. Each micro-batch emits the full list, for use with a snapshot sink.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between zero and min_share")
    top_k = math.ceil(1 / (min_share - max_error))
    sketch_size = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    top_words = F.call_function(
        "approx_top_k", F.col("word"), F.lit(top_k), F.lit(max(sketch_size, top_k))
    )
    summary_df = words.filter(F.isnotnull("word")).agg(
        top_words.alias("top"), F.count("*").alias("total_cnt")
    )
    counts_df = summary_df.select(
        F.inline("top").alias("word", "count_estimate"), "total_cnt"
    )
    frequent_df = counts_df.filter(
        F.col("count_estimate") / F.col("total_cnt") >= min_share
    )
    return run.start(frequent_df, sink, mode="complete")


def _build_text_struct(
    joined_text: Column, word_cnt: Column, last_msg_id: Column
) -> Column:
    return F.struct(
        joined_text.alias("joined_text"),
        word_cnt.alias("word_cnt"),
        last_msg_id.alias("last_msg_id"),
    )


def _concat_texts(texts: Column) -> Column:
    word_cnt = F.reduce(
        texts["word_cnt"], F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    return _build_text_struct(
        F.array_join(texts["joined_text"], ""),
        word_cnt,
        F.element_at(texts, -1)["last_msg_id"],
    )
