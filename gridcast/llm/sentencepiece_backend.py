"""SentencePiece models run by the tokenizers library.

The model file is parsed and its parts rebuilt: normaliser, the marker for spaces, unigram scores or
merge ranks, and byte fallback.  Every different word that is encoded is also given to SentencePiece
itself, and each document says whether the two agree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Regex, Tokenizer, models, normalizers

from gridcast.llm.bytehash import give_back_memory, text_slices
from gridcast.llm.staging import read
from gridcast.llm.wordwise import WordwiseEncoder, end_to_end, remembered, tokenizer_file

SPACE = "▁"

# Piece types and model types of the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2

# Words that a worker remembers; it holds two libraries besides.
REMEMBERED_PARTS = 300_000


def rebuild(model) -> Tokenizer:
    """A tokenizer for a parsed model.  It takes normalised text with markers for spaces."""

    pieces, kind = list(model.pieces), model.trainer_spec.model_type
    fallback = model.trainer_spec.byte_fallback
    unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
    if kind == UNIGRAM:
        backend = models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback)
    elif kind == BPE:
        ids = {p.piece: i for i, p in enumerate(pieces)}
        joined = []
        for i, p in enumerate(pieces):
            if p.type in (NORMAL, USER_DEFINED, UNUSED):
                halves = ((p.piece[:k], p.piece[k:]) for k in range(1, len(p.piece)))
                joined += [(-p.score, i, a, b) for a, b in halves if a in ids and b in ids]
        merges = [(a, b) for _, _, a, b in sorted(joined, key=lambda m: m[:2])]
        backend = models.BPE(ids, merges, unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError(f"model type {kind} is neither unigram nor BPE")
    return Tokenizer(backend)


def rebuild_normaliser(model) -> normalizers.Normalizer | None:
    """The changes that a model makes to a text before it marks spaces; None if there are none."""
    spec, steps = model.normalizer_spec, []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip(True, True)]
    return normalizers.Sequence(steps) if steps else None


class PieceCodec:
    """Ids for texts and texts for ids, by one model file."""

    # Set on the first id of a word for which SentencePiece itself gave other ids; its ids are then used.
    _DIFFERS = np.uint32(1 << 31)

    def __init__(self, path: str, threads: int = 2):
        os.environ |= {"TOKENIZERS_PARALLELISM": str(threads > 1).lower(), "RAYON_NUM_THREADS": str(threads)}
        with open(path, "rb") as file:
            data = file.read()
        model = ModelProto.FromString(data)
        if model.trainer_spec.treat_whitespace_as_suffix or not model.normalizer_spec.escape_whitespaces:
            raise ValueError("only models that mark spaces in front of words are supported")
        self._backend, self._normaliser, self._prefix = rebuild(model), rebuild_normaliser(model), model.normalizer_spec.add_dummy_prefix
        self._threads, self._judge = threads, SentencePieceProcessor(model_proto=data)
        # A text may be cut before a space if no piece goes on over one.
        whole = any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces if p.type != CONTROL)
        self._wordwise = WordwiseEncoder(self._parts, b"" if whole or not self._prefix else b" ", REMEMBERED_PARTS)
        shown = [self._shown(p) for p in model.pieces]
        self._bytes = np.frombuffer(b"".join(shown), np.uint8)
        self._sizes = np.array([len(b) for b in shown])
        self._places = np.cumsum(self._sizes) - self._sizes

    @staticmethod
    def _shown(piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        return {UNKNOWN: " \u2047 ".encode(), CONTROL: b""}.get(piece.type, piece.piece.replace(SPACE, " ").encode())

    def _parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._backend.encode_batch_fast([t.replace(" ", SPACE) for t in texts], add_special_tokens=False)]
        # SentencePiece puts the space in front by itself, but not before nothing.
        known = self._judge.encode([t[1:] if self._prefix else t for t in texts], num_threads=self._threads)
        for i, (ours, theirs) in enumerate(zip(found, known, strict=True)):
            if ours != theirs and texts[i] != " ":
                found[i] = [theirs[0] | int(self._DIFFERS), *theirs[1:]] if theirs else []
        return end_to_end(found)

    def prepare(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Normalised texts, with a space in front of each that isn't empty."""
        if self._normaliser:
            raw = data.tobytes()
            texts = [self._normaliser.normalize_str(raw[a:b].decode()).encode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        if not self._prefix:
            return data, offsets
        filled = np.diff(offsets) > 0
        return np.insert(data, offsets[:-1][filled], 32), offsets + np.concatenate([[0], np.cumsum(filled)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of prepared texts, each text's bounds among them, and whether both libraries agree on it."""
        ids, bounds = self._wordwise.encode(data, offsets)
        differs = np.concatenate([[0], np.cumsum(ids >= self._DIFFERS)])[bounds]
        return ids & ~self._DIFFERS, bounds, np.diff(differs) == 0

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The prepared texts that ids stand for: bytes end to end, and offsets."""
        size = self._sizes[ids]
        before = np.concatenate([[0], np.cumsum(size)])
        return self._bytes[np.repeat(self._places[ids] - before[:-1], size) + np.arange(before[-1])], before[bounds]

    def text(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        data, _ = self.decode(ids, np.array([0, len(ids)]))
        return data.tobytes().decode("utf-8", "replace").removeprefix(" " if self._prefix else "")


def encode_pieces(documents: DataFrame, model: str, threads: int = 2) -> DataFrame:
    """``doc_id, n_tokens, ids, agrees, round_trip`` for every text (``doc_id``, ``text``).

    ``agrees`` says that SentencePiece gives the same ids, ``round_trip`` that the ids decode to the
    normalised text; it is false where a text holds the marker for spaces itself.  Null texts are
    empty and have no ids.  Repeated rows each return one; extra columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model, threads)  # both libraries' tables are large, so they go with the task
        for batch in batches:
            for a, b, *texts in text_slices(batch["text"], 1 << 20):
                data, offsets = codec.prepare(*texts)
                ids, bounds, agrees = codec.encode(data, offsets)
                back, ends = codec.decode(ids, bounds)
                same = np.full(b - a, True)
                if not np.array_equal(back, data) or not np.array_equal(ends, offsets):
                    same = np.array([np.array_equal(back[ends[i] : ends[i + 1]], data[offsets[i] : offsets[i + 1]]) for i in range(b - a)])
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], pa.array(np.diff(bounds)), lists, pa.array(agrees), pa.array(same)], ["doc_id", "n_tokens", "ids", "agrees", "round_trip"])
        del codec
        give_back_memory()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encoded, "doc_id long, n_tokens long, ids array<int>, agrees boolean, round_trip boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, text`` for every list of ``ids``; a null list is an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = remembered(PieceCodec, model, 2)
        for batch in batches:
            texts = [codec.text(np.array(ids or [], np.int64)) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the 32k piece vocabulary, and check the ids by decoding them."""
    return encode_pieces(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
