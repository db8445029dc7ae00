"""SentencePiece encoding with byte offsets into the original text, and decoding.

Texts are normalised here using the model's character map, so the source offset of each normalised byte is known.
The sentencepiece library only handles segmentation, and piece lengths are used to map pieces back to source spans.
Rows are processed independently, so no shuffle is needed.
"""

import hashlib
import os
from collections import defaultdict
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tallyloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
    to_list_array,
    to_struct_array,
    make_text_udf,
)
from tallyloom.llm.expressions import text_or_empty, with_struct_fields
from tallyloom.llm.normalizer import SPACE_MARK, CharacterMap, Normalizer

DEFAULT_MODEL = "piece_bpe_32k.model"

_ENCODING_SCHEMA = "ids array<int>, offsets array<int>"
_AUDIT_SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2
_USER_DEFINED, _BYTE = 4, 6

# Appending this to a serialized model disables normalisation: no character map, no dummy prefix, all spaces kept.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """A SentencePiece model. It is serialized with the tasks, so executors need the library but not the model file."""

    def __init__(self, serialized: bytes):
        model = _parse_protobuf(serialized)
        trainer_spec, normalizer_spec = (
            _parse_protobuf(b"".join(model[field])) for field in (_TRAINER, _NORMALIZER)
        )
        if _last_or_default(
            trainer_spec[_SPACE_AS_SUFFIX], False
        ) or not _last_or_default(normalizer_spec[_ESCAPE_SPACES], True):
            raise ValueError(
                "Only models that mark a space at the start of a piece are supported."
            )
        pieces = [
            (piece[_PIECE_TEXT][0], _last_or_default(piece[_PIECE_TYPE], 1))
            for piece in map(_parse_protobuf, model[_PIECES])
        ]
        piece_texts = [text.replace(SPACE_MARK, b" ") for text, _ in pieces]

        self._serialized = serialized
        self._normalizer = Normalizer(
            CharacterMap(_last_or_default(normalizer_spec[_CHARACTER_MAP], b"")),
            [text for text, kind in pieces if kind == _USER_DEFINED],
            bool(_last_or_default(normalizer_spec[_DUMMY_PREFIX], True)),
            bool(_last_or_default(normalizer_spec[_REMOVE_EXTRA_SPACES], True)),
        )
        self._lengths = np.array(
            [
                1 if kind == _BYTE else len(text)
                for text, (_, kind) in zip(piece_texts, pieces)
            ]
        )
        # If no piece crosses a word boundary, no BPE merge does either, so each distinct word is segmented only once.
        self._by_word = (
            _last_or_default(trainer_spec[_MODEL_TYPE], 1) == _BPE_MODEL_TYPE
            and b" " in piece_texts
            and not any(b" " in text.lstrip(b" ") for text in piece_texts)
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> "PieceModel":
        """Load a model from the driver's local disk. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized + _NO_NORMALIZATION)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode a non-empty batch of UTF-8 texts into token ``ids`` and byte ``offsets``."""
        sources = texts.to_pylist()
        normalized, offset_maps = zip(*map(self._normalizer.normalize, sources))
        text_bounds = lengths_to_offsets(list(map(len, normalized)))
        ids, piece_bounds = self._segment(np.concatenate(normalized), text_bounds)

        first_pieces = np.searchsorted(piece_bounds, text_bounds)
        text_indices = np.arange(len(sources) + 1)
        bos_id = self._segmenter.bos_id()
        eos_id = self._segmenter.eos_id()
        prefix_ids = np.int32([bos_id] * (bos_id >= 0))
        suffix_ids = np.int32([eos_id] * (eos_id >= 0))
        all_ids, all_offsets = [], []
        for source, offset_map, start, (first, last) in zip(
            sources, offset_maps, text_bounds, pairwise(first_pieces)
        ):
            source_offsets = offset_map[piece_bounds[first : last + 1] - start]
            all_ids += prefix_ids, ids[first:last], suffix_ids
            all_offsets += (
                np.zeros_like(prefix_ids),
                source_offsets,
                np.full_like(suffix_ids, len(source)),
            )
        id_bounds = first_pieces + text_indices * (len(prefix_ids) + len(suffix_ids))
        return to_struct_array(
            ids=to_list_array(id_bounds, np.concatenate(all_ids)),
            offsets=to_list_array(
                id_bounds + text_indices, np.concatenate(all_offsets)
            ),
        )

    def decode(self, ids: np.ndarray) -> str:
        return self._decoder.decode(ids.tolist()) if len(ids) else ""

    def _segment(
        self, data: np.ndarray, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment concatenated normalised texts, returning the token ids and the piece boundaries in ``data``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_bounds] = True
        words = to_binary_array(np.flatnonzero(is_boundary), data).dictionary_encode()
        unique_words = words.dictionary.cast(pa.string()).to_pylist()
        word_indices = words.indices.to_numpy()

        segmented = pa.array(
            self._segmenter.encode(unique_words, num_threads=1), pa.list_(pa.int32())
        )
        ids = segmented.values.to_numpy()
        word_bounds = segmented.offsets.to_numpy()
        lengths = self._lengths[ids]
        for word_no in np.unique(
            np.searchsorted(
                word_bounds, np.flatnonzero(ids == self._segmenter.unk_id()), "right"
            )
        ):
            pieces = self._segmenter.encode(unique_words[word_no - 1], out_type=str)
            piece_bytes = (piece.encode().replace(SPACE_MARK, b" ") for piece in pieces)
            lengths[word_bounds[word_no - 1] : word_bounds[word_no]] = list(
                map(len, piece_bytes)
            )
        _, piece_indices = expand_ranges(
            word_bounds[word_indices], word_bounds[word_indices + 1]
        )
        return ids[piece_indices], lengths_to_offsets(lengths[piece_indices])


def encode_documents(
    documents: DataFrame, model: PieceModel, audit: bool = False
) -> DataFrame:
    """Tokenize each text, adding or replacing the ``ids`` and ``offsets`` columns.

    The ids match the sentencepiece library's, wrapped in BOS and EOS ids if the model defines them. Piece ``n`` maps
    to bytes ``offsets[n]`` to ``offsets[n + 1]`` of the UTF-8 text. If one character produces several pieces, the last
    spans its bytes and the others have empty spans. With ``audit``, the ``audit_encoding`` columns are appended.

    Each row is encoded in full and independently, so duplicate rows get identical results and empty input gives empty
    output. A null text is treated as empty and yields only the BOS and EOS ids. Invalid UTF-8 bytes are replaced with
    U+FFFD before encoding.
    """
    if not audit:
        return with_struct_fields(
            documents,
            make_text_udf(model.encode, _ENCODING_SCHEMA)(_valid_utf8_bytes()),
        )

    def encode_and_audit(texts: pa.Array) -> pa.StructArray:
        ids, offsets = model.encode(texts).flatten()
        return to_struct_array(
            ids=ids, offsets=offsets, **_compute_audit_fields(ids, model)
        )

    return with_struct_fields(
        documents,
        make_text_udf(encode_and_audit, f"{_ENCODING_SCHEMA}, {_AUDIT_SCHEMA}")(
            _valid_utf8_bytes()
        ),
    )


def audit_encoding(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each text as ``encode_documents`` does and decode it, adding only the round-trip audit columns.

    These are ``n_tokens``, ``ids_sha256`` (over the ids as little-endian 32-bit integers) and ``decoded_sha256``, which
    equals the SHA-256 of the original text if the round trip is lossless.
    """

    def audit_batch(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            **_compute_audit_fields(model.encode(texts).field("ids"), model)
        )

    return with_struct_fields(
        documents, make_text_udf(audit_batch, _AUDIT_SCHEMA)(_valid_utf8_bytes())
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. A null array gives null, and null ids are skipped."""

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        texts = [
            model.decode(ids.values.drop_null().to_numpy()) if ids.is_valid else None
            for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    return encoded.withColumn("decoded", decode("ids"))


def _valid_utf8_bytes() -> Column:
    return make_valid_utf8(text_or_empty()).cast("binary")


def _compute_audit_fields(
    id_lists: pa.ListArray, model: PieceModel
) -> dict[str, pa.Array]:
    rows = np.split(
        id_lists.values.to_numpy().astype("<u4"), id_lists.offsets.to_numpy()[1:-1]
    )
    return {
        "n_tokens": pa.array(map(len, rows), pa.int64()),
        "ids_sha256": pa.array(hashlib.sha256(ids).hexdigest() for ids in rows),
        "decoded_sha256": pa.array(
            hashlib.sha256(model.decode(ids).encode()).hexdigest() for ids in rows
        ),
    }


def _parse_protobuf(data: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values by field number: integers for varints, raw bytes for other wire types."""
    fields, position = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = data[position]
            value, shift, position = (
                value | (byte & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 0x80:
                return value

    while position < len(data):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(data[position : position + length])
            position += length
    return fields


def _last_or_default(values: list, default: object):
    return values[-1] if values else default
