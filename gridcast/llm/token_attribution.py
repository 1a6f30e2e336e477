"""How many tokens each section of a document costs, when the document is encoded as a whole.

Encoding sections apart gives other tokens at their edges, so each text is encoded once and its
tokens' character spans are joined with the sections' spans.  A stated rule shares out tokens that
cross an edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.bytehash import text_slices
from gridcast.llm.staging import read
from gridcast.llm.wordwise import byte_bpe_encoder, remembered, token_sizes, tokenizer_file

# Who gets a token that crosses an edge: the section with its first byte, the one with its last, or
# each section by its share of the token's bytes.
RULES = ("first", "last", "shared")


def running_tokens(sizes: np.ndarray, rule: str) -> np.ndarray:
    """The tokens before each byte, for tokens of these sizes end to end."""
    ends = np.cumsum(sizes)
    weights = np.zeros(int(ends[-1]) + 1 if len(ends) else 1)
    if rule == "shared":
        weights[1:] = np.repeat(1 / np.maximum(sizes, 1), sizes)
    else:
        weights[ends - sizes + 1 if rule == "first" else ends] = 1
    return np.cumsum(weights)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line, line feed included, and each text's bounds among them."""
    edge = np.zeros(len(data) + 1, bool)
    edge[1:] = data == 10
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    return edges[:-1], edges[1:], np.searchsorted(edges, offsets)


def given_spans(sections: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for lists of character spans, which are cut to the text; a null list has no sections."""
    letters = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(letters, offsets)
    spans = sections.to_pylist()
    counts = [len(s or ()) for s in spans]
    text = np.repeat(np.arange(len(spans)), counts)
    edges = np.array([[x["start"] or 0, x["end"] or 0] for s in spans for x in s or ()], np.int64).reshape(-1, 2)
    edges = np.clip(edges, 0, np.diff(first)[text][:, None]) + first[text][:, None]
    starts, ends = np.append(letters, len(data))[edges].T
    return starts, np.maximum(starts, ends), np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def section_tokens(documents: DataFrame, tokenizer: str, sections: str | None = None, rule: str = "first") -> DataFrame:
    """``doc_id, n_tokens, section_tokens``: the tokens of each text and of each of its sections.

    ``sections`` names a column with a list of character spans (``start``, ``end``), which may leave
    gaps or overlap; without it the sections are the lines, whose tokens add up to ``n_tokens``.
    ``rule`` is one of :data:`RULES`.  Null texts are empty: no tokens and no lines.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = remembered(byte_bpe_encoder, tokenizer), remembered(token_sizes, tokenizer)
        for batch in batches:
            for a, b, data, offsets in text_slices(batch["text"], 4 << 20):
                ids, bounds = encoder.encode(data, offsets)
                before = running_tokens(sizes[ids], rule)
                starts, ends, limits = given_spans(batch["sections"][a:b], data, offsets) if sections else line_spans(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(before[ends] - before[starts]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], pa.array(np.diff(bounds)), lists], ["doc_id", "n_tokens", "section_tokens"])

    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    if sections:
        columns.append(F.col(sections).cast("array<struct<start:long,end:long>>").alias("sections"))
    return documents.select(*columns).mapInArrow(counted, "doc_id long, n_tokens long, section_tokens array<double>")


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document and of each of its lines, with the 50k byte-level vocabulary."""
    return section_tokens(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
