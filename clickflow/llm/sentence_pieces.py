"""SentencePiece encoding that keeps every piece's place in the original text, and decoding.

A text is normalised first by the model's own character map, with the source of every byte.  The
library then merges the normalised text into pieces, whose lengths lead back to the original bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.character_map import MARK, Normaliser
from clickflow.llm.words import text_bytes
from clickflow.tables import load

MODEL_FILE = "piece_bpe_32k.model"
#: Longer texts are encoded in parts that begin at a space between two letters or digits, which no piece crosses.
PART_BYTES = 1 << 20
_PART_END = re.compile(rb"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
NORMAL, BYTE, USER_DEFINED = 1, 6, 4
BPE = 2
ENCODED = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
_encoders: dict[str, "PieceEncoder"] = {}


def model_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceEncoder:
    """Encodes texts as the library does with a BPE model that falls back to bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        kinds = np.array([p.type for p in proto.pieces])
        crossing = any(MARK.decode() in p.piece.lstrip(MARK.decode()) for p in proto.pieces)
        if (proto.trainer_spec.model_type != BPE or (kinds == BYTE).sum() != 256 or (kinds == USER_DEFINED).any()
                or crossing or not proto.normalizer_spec.escape_whitespaces):
            raise ValueError("not a BPE model with byte fallback, pieces within words and no symbols of its user")
        self._normalise = Normaliser(proto.normalizer_spec)
        #: Bytes that a piece covers; of a character's byte pieces, the last one covers it all.
        self._widths = np.array([len(p.piece.encode()) if p.type == NORMAL else 0 for p in proto.pieces])
        self._characters = np.zeros(len(kinds), dtype=np.int64)
        byte_values = [int(p.piece[3:5], 16) if p.type == BYTE else 0x80 for p in proto.pieces]
        for first, width in ((0, 1), (0x80, 0), (0xC0, 2), (0xE0, 3), (0xF0, 4)):
            self._characters[np.array(byte_values) >= first] = width
        self._characters[kinds != BYTE] = 0
        spec = proto.normalizer_spec
        spec.Clear()
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self._library = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def _part(self, text: bytes, first: bool, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        normal, source = self._normalise(text, first, last)
        ids = self._library.encode(normal.decode(), out_type="numpy")
        widths = self._widths[ids]
        begun = np.flatnonzero(self._characters[ids])
        size = self._characters[ids[begun]]
        widths[begun + size - 1] = size
        ends = np.cumsum(widths)
        return ids, source[ends - widths], source[ends]

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a UTF-8 text, and the first byte and the end of each piece in it."""
        found, at = [], 0
        while at < len(text) or not found:
            cut = _PART_END.search(text, at + PART_BYTES)
            end = cut.start() if cut else len(text)
            ids, starts, ends = self._part(text[at:end], at == 0, end == len(text))
            found.append((ids, starts + at, ends + at))
            at = end
        return tuple(np.concatenate(column) for column in zip(*found))


def _encoder(path: str) -> PieceEncoder:
    if path not in _encoders:
        with open(path, "rb") as file:
            _encoders[path] = PieceEncoder(file.read())
    return _encoders[path]


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays), kind))


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Pieces of the ``text`` of every document, as the library gives them for the model file ``model``.

    Returns ``doc_id``, ``ids``, and ``starts`` and ``ends``: the bytes of the original UTF-8 text that
    each piece covers.  A character outside the vocabulary is one piece for each of its bytes, of which
    the last one covers it.  Null and empty texts have no pieces, repeated rows and null ids are kept,
    and other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            texts, held, size = text_bytes(batch.column(1)), [], 0
            for row, text in enumerate(texts):
                held.append(encoder.encode(text))
                size += len(text)
                if size >= PART_BYTES or row == len(texts) - 1:
                    ids, starts, ends = zip(*held)
                    yield pa.record_batch([batch.column(0).slice(row + 1 - len(held), len(held)), _lists(ids, pa.int32()),
                                           _lists(starts, pa.int32()), _lists(ends, pa.int32())],
                                          ["doc_id", "ids", "starts", "ends"])
                    held, size = [], 0

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the library makes of them; null or no ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=model)
        for batch in batches:
            column = batch.column(1)
            ids = np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().fill_null(0))[:-1])
            texts = [library.decode(own.tolist()) if len(own) else "" for own in ids[:len(column)]]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode them again, and give the number of pieces and digests of both results."""
    decoded = decode_pieces(encode_pieces(load(spark, data_dir, "documents"), model_path()), model_path())
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
