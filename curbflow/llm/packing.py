"""Tokenize documents and pack them into training sequences with little padding.

Token ids are stored as ``binary``, four little-endian bytes each, which is how training code maps them into memory.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbflow.llm import batches
from curbflow.llm.documents import temp_column_name, text_or_empty
from curbflow.llm.packing_plan import plan_packing
from curbflow.llm.tables import (
    Materializer,
    constant_table,
    scratch_tables,
    store,
    with_prefix_sum,
)
from curbflow.llm.word_cache import WordCache

WINDOW = 4096
MAX_DEPTH = 4
LENGTH_CLASSES = 256

_ID_BYTES = 4
_ENCODE_BATCH_BYTES = 2**16


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each whole text, append ``end_id``, and cut only where a document is longer than ``window``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` per piece, and no other input column. A null
    or empty text is the end id alone. Every row is tokenized, also one whose id is null or repeated.
    ``word_by_word`` is much faster, and gives the same ids for a tokenizer that splits at white space and drops it.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def cut(batch: pa.RecordBatch) -> batches.Columns:
        encoded = _build_encoder(definition.value, word_by_word)(batch["text"])
        tokens = batches.list_lengths(encoded) + 1
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(tokens - 1), end_id
        ).astype("<u4")
        pieces = -(-tokens // window)
        row = np.repeat(np.arange(len(batch)), pieces)
        starts = batches.ranges(np.zeros_like(pieces), pieces) * window
        lengths = np.minimum(tokens[row] - starts, window)
        content = batches.binary_array(
            ids, _ID_BYTES * batches.sizes_to_offsets(lengths)
        )
        return batch["doc_id"].take(row), starts, lengths, tokens[row], content

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return batches.map_batches(
        texts, cut, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def pack(
    pieces: DataFrame,
    window: int = WINDOW,
    depth: int = MAX_DEPTH,
    length_classes: int = LENGTH_CLASSES,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` there. Both are gapless from 0, and no piece is cut.

    Pieces need ``doc_id``, ``start`` and a ``length`` from 1 to ``window``; other columns are carried along.
    The plan combines up to ``depth`` of ``length_classes`` steps of length, and fills the room that truly remains by
    exact length. Pieces of one length, repeats included, are dealt out in hash order.
    """
    piece = temp_column_name("piece")
    pieces = store(
        pieces.drop("sequence_id", "offset").withColumn(
            piece, F.monotonically_increasing_id()
        )
    )
    sizes = pieces.select(piece, "length", F.xxhash64("doc_id", "start").alias("lot"))
    with scratch_tables(pieces.sparkSession) as keep:
        return pieces.join(
            store(
                _assign_placements(sizes, piece, window, depth, length_classes, keep)
            ),
            piece,
        ).drop(piece)


def assemble_sequences(
    placed: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Per sequence, its ``n_tokens`` and its ``ids``, padded to ``window`` unless their number is a power of two."""
    tokens = F.sum("length")
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    content = F.array_join(parts.cast("array<string>"), "").cast("binary")
    padded_bytes = _ID_BYTES * F.when(F.bit_count(tokens) == 1, tokens).otherwise(
        window
    ).cast("int")
    padded = F.rpad(content, padded_bytes, F.lit(pad_id.to_bytes(_ID_BYTES, "little")))
    return placed.groupBy("sequence_id").agg(
        tokens.alias("n_tokens"), padded.alias("ids")
    )


@lru_cache(maxsize=1)
def _build_encoder(
    definition: str, word_by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_some(texts: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def encode(texts: pa.Array) -> pa.ListArray:
        parts = batches.slice_by_size(
            pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_BYTES
        )
        return pa.concat_arrays([encode_some(texts[part]) for part in parts])

    if not word_by_word:
        return encode
    cache = WordCache(encode)
    return lambda texts: cache.encode(pc.ascii_split_whitespace(texts))


def _assign_placements(
    sizes: DataFrame,
    piece: str,
    window: int,
    depth: int,
    length_classes: int,
    keep: Materializer,
) -> DataFrame:
    counts = dict(
        sizes.groupBy(F.when(F.col("length").between(1, window), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces are empty or longer than the window")
    histogram = np.array([counts.get(length, 0) for length in range(window + 1)])
    schema = "length: long, first_rank: long, pieces: long, first_sequence: long, per_sequence: long"
    quotas = keep(
        constant_table(
            sizes.sparkSession,
            _pattern_rank_ranges(histogram, depth, length_classes),
            schema,
        )
    )

    ranked = with_prefix_sum(sizes, ["length", "lot", piece], F.lit(1), "rank", keep)
    dealt = ranked.join(F.broadcast(quotas), "length").withColumn(
        "turn", F.col("rank") - F.col("first_rank")
    )
    dealt = dealt.filter((F.col("turn") >= 0) & (F.col("turn") < F.col("pieces")))
    dealt = dealt.withColumn(
        "sequence_id", F.expr("first_sequence + turn div per_sequence")
    )
    so_far = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    return dealt.select(
        piece, "sequence_id", (so_far - F.col("length")).alias("offset")
    )


def _pattern_rank_ranges(
    histogram: np.ndarray, depth: int, length_classes: int
) -> list[dict]:
    """For each pattern and length, the ranks of the pieces that it takes. There are a few rows per length."""
    next_rank = Counter(dict(enumerate(batches.sizes_to_offsets(histogram).tolist())))
    quotas, sequences = [], 0
    for lengths, repeats in plan_packing(histogram, depth, length_classes):
        for length, count in lengths.items():
            quotas.append(
                {
                    "length": length,
                    "first_rank": next_rank[length],
                    "pieces": count * repeats,
                    "first_sequence": sequences,
                    "per_sequence": count,
                }
            )
            next_rank[length] += count * repeats
        sequences += repeats
    return quotas
