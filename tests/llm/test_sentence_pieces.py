from __future__ import annotations

import random
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from curbflow.llm.queries import PIECE_MODEL
from curbflow.llm.sentence_pieces import Codec, decode, encode
from curbflow.llm.word_cache import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, generate_prose

PARTS = [
    *"ab \n\0▁é梦\U0001f9ff",
    "the",
    "ing",
    "   ",
    "<s>",
    "<0x41>",
    "a" * 30,
    "=" * 17,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=15).map("".join) | st.text(),
    min_size=1,
    max_size=20,
)


def byte_pair_model() -> bytes:
    return Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()


def unigram_model() -> bytes:
    """Build a model from the real special and byte pieces, plus synthetic pieces whose scores sum without rounding."""
    model = ModelProto.FromString(byte_pair_model())
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    del model.pieces[259:]
    words = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abt", repeat=size)
    ]
    for piece in ["▁", "▁▁", "he", *words, *(f"▁{word}" for word in words[:12])]:
        model.pieces.add(piece=piece, score=-rng.randrange(1024, 4096) / 1024)
    return model.SerializeToString()


@cache
def both_coders(make_model) -> tuple[Codec, SentencePieceProcessor]:
    return Codec(make_model()), SentencePieceProcessor(model_proto=make_model())


@pytest.mark.parametrize("make_model", [byte_pair_model, unigram_model])
@settings(deadline=None, database=None, max_examples=40)
@given(TEXTS)
def test_encoding_matches_reference_and_round_trips(make_model, texts):
    codec, reference = both_coders(make_model)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(
        st.tuples(st.sampled_from([*PARTS, "ab", "-=", "inter"]), st.integers(1, 400)),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_reference_for_long_runs_without_spaces(runs):
    (codec, reference), text = both_coders(byte_pair_model), "".join(
        part * count for part, count in runs
    )
    assert codec.encode(pa.array([text])).to_pylist() == reference.encode([text])


def test_suffix_of_long_word_can_change_first_token():
    # In this synthetic vocabulary, each pair has a higher merge priority than the pair to its left.
    model = ModelProto.FromString(byte_pair_model())
    word = "".join(map(chr, range(0x4E00, 0x4E00 + 1000)))
    del model.pieces[259:]
    for score, piece in enumerate(["▁", *word, *map("".join, pairwise(word))]):
        model.pieces.add(piece=piece, score=score)
    serialized = model.SerializeToString()
    texts = [word, word[:-1], word[1:]]
    reference = SentencePieceProcessor(model_proto=serialized)
    assert Codec(serialized).encode(pa.array(texts)).to_pylist() == reference.encode(
        texts
    )


def test_decode_handles_special_and_invalid_ids():
    codec, reference = both_coders(byte_pair_model)
    word_id = reference.piece_to_id("▁the")
    lead_byte_id = reference.piece_to_id("<0xC3>")
    id_lists = [
        [],
        [1, word_id, word_id, 2],
        [word_id, lead_byte_id],
        [word_id, 0],
        [reference.piece_to_id("<0x20>"), word_id],
    ]
    assert codec.decode(pa.array(id_lists)).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]
    assert codec.decode(pa.array([None, [None], [-1], [32_000]])).to_pylist() == [
        "",
        *[reference.decode([0])] * 3,
    ]


def test_codec_rejects_model_that_normalizes_text():
    model = ModelProto.FromString(byte_pair_model())
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalizes text"):
        Codec(model.SerializeToString())


def test_dataframe_with_very_long_texts_and_words_round_trips(spark):
    texts = [
        None,
        "",
        " ",
        generate_prose(1, 60_000, "bb"),
        generate_prose(2, 40_000).replace(" ", ""),
        "a" * 300_001,
    ]
    path, (_, reference) = resolve_tokenizer_path(PIECE_MODEL), both_coders(
        byte_pair_model
    )
    decoded_df = decode(encode(documents(spark, enumerate(texts)), path), path)
    assert_same_rows(
        decoded_df.select("ids", "decoded"),
        [(reference.encode(text or ""), text or "") for text in texts],
    )
