from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from patchrank.llm.piece_model import SentencePieceModel
from patchrank.llm.sentence_pieces import Decoder, Encoder, decode_pieces, encode_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    extra_columns_preserved,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support.tables import values

# Protobuf fragments that each override one setting when appended to a serialized model.
WITHOUT_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
REMOVE_EXTRA_WHITESPACES = b"\x1a\x02\x20\x01"
AS_UNIGRAM = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.mark.parametrize("override", [b"", WITHOUT_DUMMY_PREFIX])
def test_encoder_and_decoder_match_sentencepiece_on_random_inputs(model_path, override):
    model_proto = Path(model_path).read_bytes() + override
    rng = Random(1)
    reference = SentencePieceProcessor(model_proto=model_proto)
    model = SentencePieceModel.parse(model_proto)
    pieces = [piece.replace("▁", " ") for piece in model.pieces]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(5000)]
    alphabets = ("ab", "the ", " ▁\n", "=-*", "0é漢\U0001f9ff")
    texts += [
        "".join(rng.choices(alphabet, k=60))
        for alphabet in alphabets
        for _ in range(200)
    ]
    texts += [char * count for char in " a-\r" for count in range(70)]
    assert Encoder(model)(pa.array(texts)).to_pylist() == reference.encode(texts)

    id_pools = [
        range(300),
        range(32_000),
        [0, 1, 2, 28705, 264, 35, 3 + 0xC3, 3 + 0xA9, 3 + 0xE2, 3 + 0x82, 3 + 0xAC],
    ]
    id_sequences = [
        rng.choices(pool, k=rng.randint(0, 8)) for pool in id_pools for _ in range(2000)
    ]
    assert Decoder(model)(pa.array(id_sequences, pa.list_(pa.int32()))) == [
        reference.decode(ids) for ids in id_sequences
    ]


def test_encoder_backtracks_when_longest_match_is_unreachable_by_bpe_merges(
    model_path, library
):
    model = SentencePieceModel.parse(Path(model_path).read_bytes())
    encoder = Encoder(model)
    vocabulary = set(model.pieces)
    backtrack_count = 0
    for word in generate_text(Random(2), 300, "bb").split():
        pieces = encoder.split(f"▁{word}")
        assert pieces == library.encode(word, out_type=str)
        backtrack_count += any(
            f"▁{word}"[:end] in vocabulary
            for end in range(len(pieces[0]) + 1, len(word) + 2)
        )
    assert backtrack_count > 10


def test_handles_edge_cases_long_texts_and_conflicting_columns(
    spark, model_path, library
):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        generate_text(rng, 100_000),
        generate_text(rng, 30_000).replace(" ", ""),
        " " * 50_001,
    ]
    input_df = with_extra_columns(
        make_documents(spark, texts), "IDS", "decoded", "pieces"
    )
    result = by_id(decode_pieces(encode_pieces(input_df, model_path), model_path))
    expected = library.encode([text or "" for text in texts])
    assert [result[doc_id]["ids"] for doc_id in range(len(texts))] == expected
    assert [result[doc_id]["decoded"] for doc_id in range(len(texts))] == [
        library.decode(ids) for ids in expected
    ]
    assert extra_columns_preserved(result.values(), "pieces")


def test_decode_handles_null_arrays_empty_arrays_and_unknown_ids(spark, model_path):
    input_df = table(
        spark,
        "ids ARRAY<BIGINT>",
        [(None,), ([],), ([264, None],), ([264, 99_999],), ([264, -1],)],
    )
    assert (
        values(decode_pieces(input_df, model_path), "decoded")
        == [("",)] * 2 + [("a ⁇ ",)] * 3
    )


def test_empty_input_returns_no_rows(spark, model_path):
    assert (
        decode_pieces(
            encode_pieces(make_documents(spark, []), model_path), model_path
        ).collect()
        == []
    )


@pytest.mark.parametrize("override", [REMOVE_EXTRA_WHITESPACES, AS_UNIGRAM])
def test_rejects_unsupported_model(model_path, override):
    with pytest.raises(ValueError, match="not supported"):
        SentencePieceModel.parse(Path(model_path).read_bytes() + override)
