"""Encode and decode text with a SentencePiece model, using a suffix array to match pieces.

Each task concatenates the uncached words in its batch, builds a suffix array over them, and searches it for every
vocabulary piece. The matches form the edges of a lattice, which is segmented with the model's own algorithm, so the
token ids match those of the SentencePiece library. No shuffle is required.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from curbflow.llm import batches, piece_lattice
from curbflow.llm.documents import text_or_empty
from curbflow.llm.word_cache import WordCache

SPACE_MARK = "▁"

_Piece = ModelProto.SentencePiece
_UNKNOWN_PENALTY = 10.0
_LATTICE_BYTES = 2**18
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Add ``ids``, the token ids of the full text. Rows are encoded independently; null or empty text has no ids.

    If ``verify`` is set, also add a ``round_trip`` flag indicating whether the ids decode back to the text. It is
    true unless the text contains U+2581, which SentencePiece cannot distinguish from a space.
    """
    model_broadcast = _broadcast_model(docs, model_path)

    def encode_batch(texts: pa.Array) -> batches.Columns:
        codec = _load_codec(model_broadcast.value)
        ids = codec.encode(texts)
        return (ids, pc.equal(codec.decode(ids), texts)) if verify else (ids,)

    return batches.with_computed_columns(
        docs,
        encode_batch,
        [text_or_empty()],
        "ids array<int>" + ", round_trip boolean" * verify,
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. A null or empty list decodes to an empty string.

    Control pieces are dropped, null and out-of-vocabulary ids map to the unknown piece, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    model_broadcast = _broadcast_model(df, model_path)
    return batches.with_computed_columns(
        df,
        lambda ids: [_load_codec(model_broadcast.value).decode(ids)],
        [F.col("ids")],
        "decoded string",
    )


class Codec:
    """Encoder and decoder for unigram or BPE models with byte fallback and no normalization. Rejects other models."""

    def __init__(self, serialized: bytes) -> None:
        model = ModelProto.FromString(serialized)
        _check_supported(model)
        surfaces = [_surface_bytes(piece, model.trainer_spec) for piece in model.pieces]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._kinds = np.array([piece.type for piece in model.pieces])
        self._ordinary = np.array(
            sorted(
                np.flatnonzero(self._kinds == _Piece.NORMAL), key=surfaces.__getitem__
            )
        )
        self._ordinary_surfaces = np.array(
            [surfaces[piece_id] for piece_id in self._ordinary]
        )
        self._byte_ids = np.array(
            sorted(np.flatnonzero(self._kinds == _Piece.BYTE), key=surfaces.__getitem__)
        )
        self._scores = np.array([piece.score for piece in model.pieces])
        self._ranks = np.append(
            np.unique(-self._scores, return_inverse=True)[1],
            piece_lattice.NO_MERGE_RANK,
        )
        self._unknown_id = model.trainer_spec.unk_id
        self._merges_pairs = model.trainer_spec.model_type == TrainerSpec.BPE
        self._prefix = " " * model.normalizer_spec.add_dummy_prefix
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        unescaped = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            unescaped,
            pc.binary_replace_slice(unescaped, 0, 0, self._prefix),
        )
        data, offsets = batches.flatten_to_bytes(prefixed)
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = batches.list_array(
            batches.binary_array(data, word_offsets),
            np.searchsorted(word_offsets, offsets),
        )
        return self._cache.encode(words)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        offsets = batches.sizes_to_offsets(batches.list_lengths(id_lists))
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown_id)
        data, token_offsets = batches.flatten_to_bytes(self._surfaces.take(ids))
        bounds = token_offsets[offsets]
        content = data.tobytes()
        first_nonempty_token = (
            np.searchsorted(token_offsets, bounds[:-1], side="right") - 1
        )
        may_have_prefix = np.append(self._kinds[ids] == _Piece.NORMAL, False)[
            first_nonempty_token
        ]
        texts = (
            _decode_utf8(content[start:end])
            for start, end in zip(bounds[:-1], bounds[1:])
        )
        stripped = [
            text.removeprefix(self._prefix) if strip else text
            for text, strip in zip(texts, may_have_prefix)
        ]
        return pa.array(stripped, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chunks = batches.slice_by_size(
            pc.binary_length(words).to_numpy(), _LATTICE_BYTES
        )
        return pa.concat_arrays(
            [self._segment(*batches.flatten_to_bytes(words[chunk])) for chunk in chunks]
        )

    def _segment(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        word_offsets = np.searchsorted(char_offsets, offsets)
        lattice = piece_lattice.match_pieces(
            data, char_offsets, self._ordinary_surfaces, self._ordinary
        )
        if self._merges_pairs:
            is_piece_start = piece_lattice.segment_bpe(
                lattice, word_offsets, self._ranks
            )
        else:
            unknown_score = self._scores[self._ordinary].min() - _UNKNOWN_PENALTY
            is_piece_start = piece_lattice.segment_unigram(
                lattice, word_offsets, self._scores, unknown_score
            )
        starts = np.flatnonzero(is_piece_start)
        pieces = lattice[starts, np.diff(starts, append=len(char_offsets))]

        counts = np.where(
            pieces == piece_lattice.NO_PIECE,
            np.diff(char_offsets[starts], append=len(data)),
            1,
        )
        byte_offsets = batches.ranges(char_offsets[starts], counts)
        pieces = np.repeat(pieces, counts)
        ids = np.where(
            pieces == piece_lattice.NO_PIECE, self._byte_ids[data[byte_offsets]], pieces
        )
        return batches.list_array(
            ids.astype(np.int32), np.searchsorted(byte_offsets, offsets)
        )


@lru_cache(maxsize=1)
def _load_codec(serialized: bytes) -> Codec:
    return Codec(serialized)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast[bytes]:
    serialized = Path(model_path).read_bytes()
    _check_supported(ModelProto.FromString(serialized))
    return df.sparkSession.sparkContext.broadcast(serialized)


def _check_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    checks = {
        "is neither unigram nor byte-pair": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "normalizes text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has custom pieces": any(
            piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
        ),
        "has pieces that span words": any(
            SPACE_MARK in piece.piece.lstrip(SPACE_MARK) for piece in model.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"cannot use a model that {' and '.join(errors)}")


def _surface_bytes(piece: _Piece, trainer: TrainerSpec) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    if piece.type == _Piece.UNKNOWN:
        return trainer.unk_surface.encode()
    return (
        b""
        if piece.type == _Piece.CONTROL
        else piece.piece.replace(SPACE_MARK, " ").encode()
    )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))
