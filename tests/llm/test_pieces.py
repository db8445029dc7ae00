import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyloom.llm import queries
from tallyloom.llm.pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode_documents,
    encode_documents,
)
from tests.llm import plain
from tests.llm.corpus import create_documents_df, read_rows
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *"ab  \n\t▁é́ﬁ㍿①Ａ ​\x01😀�",
    "the",
    " the",
    "ｶﾞ",
    "<s>",
    "<0x41>",
    " " * 20,
]
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)),
    min_size=1,
    max_size=4,
)


def read_model_bytes() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def build_model_with_normalizer(rule_name: str, remove_extra_spaces: bool) -> bytes:
    """Return the serialized model with a built-in SentencePiece normalizer spec appended to override the original."""
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": remove_extra_spaces,
    }
    spec = SentencePieceNormalizer(
        rule_name=rule_name, **options
    ).serialized_normalizer_spec()
    length_varint = bytes(
        [len(spec) & 0x7F | 0x80, len(spec) >> 7 & 0x7F | 0x80, len(spec) >> 14]
    )
    return read_model_bytes() + b"\x1a" + length_varint + spec


@pytest.fixture(scope="module", params=[None, ("nmt_nfkc", True), ("nfkc_cf", False)])
def ours_and_theirs(request) -> tuple[PieceModel, SentencePieceProcessor]:
    model_bytes = (
        build_model_with_normalizer(*request.param)
        if request.param
        else read_model_bytes()
    )
    return PieceModel(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


def test_ids_and_decoded_texts_match_sentencepiece(spark, corpus_dir):
    reference = SentencePieceProcessor(model_proto=read_model_bytes())
    expected = []
    for row in read_rows(corpus_dir, "documents"):
        ids = reference.encode(row["text"] or "", add_bos=True, add_eos=True)
        digests = map(
            plain.sha256, (np.array(ids, "<u4").tobytes(), reference.decode(ids))
        )
        expected.append(
            dict(
                zip(("ids_sha256", "decoded_sha256"), digests),
                doc_id=row["doc_id"],
                n_tokens=len(ids),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, corpus_dir), expected)


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_ids_and_offsets_match_sentencepiece_for_each_normalizer(
    ours_and_theirs, texts
):
    model, reference = ours_and_theirs
    encoded = model.encode(pa.array([text.encode() for text in texts])).to_pylist()
    for text, (ids, offsets) in zip(texts, map(dict.values, encoded)):
        assert ids == reference.encode(text, add_bos=True, add_eos=True)
        assert offsets == sorted(offsets) and (offsets[0], offsets[-1]) == (
            0,
            len(text.encode()),
        )
        pieces = reference.encode(text, out_type="proto").pieces
        pieces_after_first = [(i, piece) for i, piece in enumerate(pieces) if i > 0]
        assert [offsets[i + 1 : i + 3] for i, _ in pieces_after_first] == [
            [piece.begin, piece.end] for _, piece in pieces_after_first
        ]


def test_offsets_map_normalized_characters_to_source_bytes():
    model_bytes = build_model_with_normalizer("nmt_nfkc", True)
    text = "  Ｔhe ﬁrst\n\ncafé ".encode()
    ids, offsets = (
        PieceModel(model_bytes).encode(pa.array([text])).to_pylist()[0].values()
    )
    assert SentencePieceProcessor(model_proto=model_bytes).id_to_piece(ids) == [
        "<s>",
        "▁The",
        "▁first",
        "▁café",
        "</s>",
    ]
    source_spans = [
        text[start:end].decode() for start, end in zip(offsets, offsets[1:])
    ]
    assert source_spans == ["  ", "Ｔhe", " ﬁrst", "\n\ncafé", " "]


def test_round_trip_preserves_text_and_offsets_cover_input(spark):
    texts = ["  two  spaces\n", "naïve 😀 𝒳", "", None]
    model = PieceModel.from_file()
    for row in decode_documents(
        encode_documents(create_documents_df(spark, enumerate(texts)), model), model
    ).collect():
        source = (row.text or "").encode()
        assert row.decoded == (row.text or "") and len(row.offsets) == len(row.ids) + 1
        assert (
            "".join(
                source[start:end].decode()
                for start, end in zip(row.offsets, row.offsets[1:])
            )
            == row.decoded
        )


def test_handles_missing_ids_and_invalid_utf8(spark):
    model = PieceModel.from_file()
    ids_df = spark.createDataFrame([(None,), ([],), ([1, None, 2],)], "ids array<int>")
    assert [row.decoded for row in decode_documents(ids_df, model).collect()] == [
        None,
        "",
        "",
    ]
    # Deliberately corrupted: the second byte is not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        decode_documents(encode_documents(invalid_utf8_df, model), model)
        .select("decoded")
        .first()[0]
        == "a�b"
    )
