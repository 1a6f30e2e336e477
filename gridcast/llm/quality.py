"""Quality scores for documents: a kernel ridge classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over twenty statistics of a text, each task
sums its share of the normal equations, and isotonic regression turns the ridge scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.bytehash import text_slices, tidy, words
from gridcast.llm.staging import read, stage

# Labelled rows used for fitting, at most; more are thinned evenly by a hash of the document id.
MAX_FIT_ROWS = 200_000

N_FOURIER = 256
KERNEL_WIDTH = 0.8
RIDGE = 1e-3
KEEP_SCORE = 0.3

# Byte classes whose shares of a text are statistics; the last two hold control and non-ASCII bytes.
BYTE_CLASSES = (
    b" \t", b"\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
    b".,;:", b"!", b"?", b"'\"`-", b"|", b"()[]{}<>", b"#$%&*+=@^_~/\\",
)
_CLASS_OF = np.full(256, len(BYTE_CLASSES), np.int64)
_CLASS_OF[128:] = len(BYTE_CLASSES) + 1
for _i, _members in enumerate(BYTE_CLASSES):
    _CLASS_OF[list(_members)] = _i
_N_CLASSES = len(BYTE_CLASSES) + 2
N_STATISTICS = _N_CLASSES + 6


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text, each about 0 to 1; an empty text has all zeros."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    text = np.repeat(np.arange(n), size)
    counts = np.bincount(text * _N_CLASSES + _CLASS_OF[data], minlength=n * _N_CLASSES).reshape(n, _N_CLASSES)
    hashes, starts, ends, bounds = words(data, offsets)
    n_words = np.diff(bounds)
    owner = np.repeat(np.arange(n), n_words)
    lengths = ends - starts
    order = np.lexsort((hashes, owner))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][fresh], minlength=n)
    mean = np.bincount(owner, lengths, n) / np.maximum(n_words, 1)
    spread = np.sqrt(np.maximum(np.bincount(owner, lengths.astype(float) ** 2, n) / np.maximum(n_words, 1) - mean**2, 0))
    lines = counts[:, 1] + (size > 0)
    extra = [
        np.log1p(size) / 12,
        np.log1p(n_words) / 10,
        np.minimum(mean / 12, 2),
        np.minimum(spread / 12, 2),
        distinct / np.maximum(n_words, 1),
        np.log1p(size / np.maximum(lines, 1)) / 8,
    ]
    return np.column_stack([np.sqrt(counts / np.maximum(size, 1)[:, None]), *extra])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; ``steps`` and ``levels`` are the calibration curve."""

    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features(statistics, self.directions, self.phases) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.steps, self.levels), 0, 1)


def fourier_features(x: np.ndarray, directions: np.ndarray, phases: np.ndarray) -> np.ndarray:
    """Features whose inner products approximate a Gaussian kernel, and a constant."""
    z = np.cos(x @ directions + phases) * np.sqrt(2 / len(phases))
    return np.column_stack([z, np.ones(len(x))])


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve nearest to the labels: mean score and mean label of each pool.

    Pool means are drawn towards the overall mean by one observation, so no pool claims certainty.
    """
    order = np.argsort(scores, kind="stable")
    prior = float(np.mean(labels)) if len(labels) else 0.5
    pools: list[list[float]] = []
    for s, y in zip(scores[order], labels[order], strict=True):
        pools.append([float(s), float(y), 1.0])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    if not pools:
        return np.zeros(1), np.array([prior])
    s, y, n = np.array(pools).T
    return s / n, np.maximum.accumulate((y + prior) / (n + 1))


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from fitting: a fifth of all ids, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _labelled_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in text_slices(batch["text"]):
            x = document_statistics(data, offsets)
            rows = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], batch["label"][a:b], rows], ["doc_id", "label", "x"])


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_FIT_ROWS, seed: int = 7) -> QualityModel:
    """Fit on the labelled documents outside the held-out fifth.

    ``labels`` has ``doc_id`` and a 0/1 column; rows with nulls are ignored and an id labelled
    twice counts once, by its smaller label.  At most about ``max_rows`` rows are used, so they can
    be broadcast to the scan of the texts.  Without any labels every score is 0.5.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("double").alias("label")).dropna()
    known = known.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("label").alias("label"))
    n = known.count()
    if n > max_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < max_rows)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    fitted = stage(
        texts.join(F.broadcast(known), "doc_id").mapInArrow(tidy(_labelled_statistics), "doc_id long, label double, x array<double>"),
        "quality-statistics",
    )
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(N_STATISTICS, N_FOURIER)) / KERNEL_WIDTH * np.sqrt(N_STATISTICS) / 2
    phases = rng.uniform(0, 2 * np.pi, N_FOURIER)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((N_FOURIER + 1, N_FOURIER + 2))
        for batch in batches:
            z = fourier_features(_matrix(batch["x"]), directions, phases)
            total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    # Every fifth of the fitting rows is left to the calibration.
    to_calibrate = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)) == 0
    parts = fitted.where(~to_calibrate).coalesce(64).mapInArrow(tidy(equations), "sums binary").collect()
    sums = sum((np.frombuffer(r.sums).reshape(N_FOURIER + 1, N_FOURIER + 2) for r in parts), np.zeros((N_FOURIER + 1, N_FOURIER + 2)))
    n_rows = max(sums[-1, -2], 1.0)
    penalty = np.eye(N_FOURIER + 1) * RIDGE * n_rows / N_FOURIER
    penalty[-1, -1] = 1e-9
    weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])
    model = QualityModel(directions, phases, weights, np.zeros(1), np.array([0.5]))

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(batch["x"]))), batch["label"]], ["raw", "label"])

    pairs = fitted.where(to_calibrate).mapInArrow(tidy(raw_scores), "raw double, label double").toArrow()
    if not len(pairs):
        return model
    return QualityModel(directions, phases, weights, *isotonic(pairs["raw"].to_numpy(), pairs["label"].to_numpy()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a document is good, for every document.

    Null and empty texts are scored like any other; extra columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch["text"]):
                found = pa.array(model.score(document_statistics(data, offsets)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], found], ["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(tidy(scored), "doc_id long, score double")


def keep_good(documents: DataFrame, model: QualityModel, least: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``documents``, all columns, whose text scores at least ``least``."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch["text"]):
                yield batch.slice(a, b - a).filter(pa.array(model.score(document_statistics(data, offsets)) >= least))

    return documents.mapInArrow(tidy(good), documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with the decision at :data:`KEEP_SCORE` and whether its label was held out."""
    documents = read(spark, folder, "documents")
    scored = score(documents, fit(documents, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
