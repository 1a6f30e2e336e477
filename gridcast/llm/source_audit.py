"""How the vocabulary of each source differs from the other sources of its language.

Identical texts are collapsed first: each is split into terms once, and its counts weigh as many
documents as it stands for in each source.  A source's usage of a term is a smoothed share, so terms
that it never uses all have the same one; pairs of sources are therefore compared only over terms that
occur, and the rest of the vocabulary is one multiplication.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.bytehash import give_back_memory
from gridcast.llm.staging import read, stage

MIN_DOCUMENTS = 30
TOP_TERMS = 50

# Shares are whole numbers of this fraction, smoothed by so many occurrences of every term.
SCALE = 1_000_000_000
SMOOTHING = 5

# Letters and everything beyond ASCII make terms; in UTF-8 these are single bytes of the one kind or the other.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
_BREAK = re.compile(rb"[^A-Za-z\x80-\xff]")

# Bytes of a text that are split at once, texts that a task gathers and entries that it counts before passing them on.
PIECE_BYTES = 4 << 20
HELD_BYTES = 32 << 20
HELD_TERMS = 250_000

# Rows compared by one task, and sources that it sets against each other at once.
TERM_ROWS = 200_000
SOURCES_AT_ONCE = 256
_COLUMNS_AT_ONCE = 2_048


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True)


def collapsed_texts(documents: DataFrame) -> DataFrame:
    """``lang, text, sources, counts`` under one ``key``: each task's different texts with the documents they stand for, by source."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple] = {}
        size = 0

        def out() -> pa.RecordBatch:
            columns = zip(*((key, lang, text, list(n), list(n.values())) for key, (lang, text, n) in held.items()), strict=True)
            kinds = pa.binary(), pa.string(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "lang", "text", "sources", "counts"])

        for lang, source, text in _rows(batches):
            key = hashlib.blake2b(text, digest_size=16, person=hashlib.md5(lang.encode()).digest()).digest()
            if key not in held:
                held[key] = lang, text, Counter()
                size += len(text) + 200
            held[key][2][source] += 1
            if size > HELD_BYTES:
                yield out()
                held, size = {}, 0
        if held:
            yield out()
        give_back_memory()

    given = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    return given.mapInArrow(collapse, "key binary, lang string, text binary, sources array<string>, counts array<long>")


def pieces(text: bytes) -> Iterator[bytes]:
    """A text in pieces of about :data:`PIECE_BYTES`, none of which ends inside a term."""
    start = 0
    while start < len(text):
        cut = _BREAK.search(text, start + PIECE_BYTES)
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, docs`` from collapsed texts in order of their keys; the empty term counts all documents."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def out() -> pa.RecordBatch:
        group = [(lang, source, term, n[term], times) for (lang, source), (n, docs) in found.items() for term, times in docs.items()]
        columns = zip(*group, strict=True)
        kinds = pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "source", "term", "n", "docs"])

    for _, copies in groupby(_rows(batches), itemgetter(0)):
        _, lang, text, *own = next(copies)
        weights = Counter(dict(zip(*own, strict=True)))
        for _, _, _, *own in copies:
            weights.update(dict(zip(*own, strict=True)))
        groups = [(*found.setdefault((lang, source), (Counter(), Counter())), times) for source, times in weights.items()]
        sole = weights.total() == 1
        terms, different = groups[0][0] if sole else Counter(), {b""}
        for piece in pieces(text):
            words = TERM.findall(piece.lower())
            terms.update(words)
            different.update(words)
        for n, docs, times in groups:
            if sole:
                docs.update(different)
            else:
                n.update({term: times * count for term, count in terms.items()})
                docs.update(dict.fromkeys(different, times))
        if sum(len(docs) for _, docs in found.values()) > HELD_TERMS:
            yield out()
            found = {}
    if found:
        yield out()
    give_back_memory()


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` for ``documents`` (``text``, ``lang``, ``source``): occurrences and documents of each term.

    Nulls are empty texts, languages and sources.  Terms are runs of letters and of characters beyond
    ASCII, with A-Z in lower case.  The empty term stands for all documents of a source.
    """
    counted = collapsed_texts(documents).repartition("key").sortWithinPartitions("key").mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (count + 5) / (total + 5 * terms))``, exactly."""
    top = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    return F.call_function("div", top, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def _partial_distances(rows: pd.DataFrame) -> pd.DataFrame:
    """For each pair of sources, how much the terms of ``rows`` add to what their distance would be without them."""
    crossed = rows["low"].iloc[0] != rows["high"].iloc[0]
    known = rows[rows["term"] == b""]
    names, unused = known["source"].to_numpy(), known["p"].to_numpy()
    used = rows[rows["term"] != b""]
    source = pd.Index(names).get_indexer(used["source"])
    term, terms = pd.factorize(used["term"])
    block = known["block"].to_numpy()
    total = np.zeros((len(names), len(names)), np.int64)
    for at in range(0, len(terms), _COLUMNS_AT_ONCE):
        own = (term >= at) & (term < at + _COLUMNS_AT_ONCE)
        p = np.repeat(unused[:, None], min(_COLUMNS_AT_ONCE, len(terms) - at), axis=1)
        p[source[own], term[own] - at] = used["p"].to_numpy()[own]
        for i in range(len(names)):
            total[i] += np.abs(p - p[i]).sum(axis=1) - p.shape[1] * np.abs(unused - unused[i])
    a, b = np.nonzero((block[:, None] != block) if crossed else ~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[a], "item": names[b], "more": total[a, b]})


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for the sources of ``documents`` (``text``, ``lang``, ``source``).

    A language's vocabulary is the terms in at least ``min_documents`` of its documents; every source
    has a smoothed share of each.  Part ``pair`` sums the differences of these shares to each other
    source of the language.  Part ``term`` lists what the source uses more than its language does, at
    most ``top_terms``.  Ranks go by value, then item.  Sources without terms take part; repeated
    rows are documents of their own; no documents give no rows.
    """
    counts = stage(term_counts(documents), "term-counts")
    kept = counts.where("term != X''").groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents)
    kept = stage(kept.select("lang", "term", "all"), "vocabulary")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    used = counts.where("term != X'' and n > 0").join(kept, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = counts.where("term = X''").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"]).withColumn("unused", F.when(F.col("terms") > 0, share(zero, F.col("total"), F.col("terms"))).otherwise(zero))
    groups = stage(groups, "sources")
    shares = used.join(groups, ["lang", "source"]).withColumns({"p": share(F.col("n"), F.col("total"), F.col("terms")), "q": share(F.col("all"), F.col("lang_total"), F.col("terms"))})
    shares = stage(shares.select("lang", "source", "term", "p", "q"), "shares")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.decode("term", "UTF-8").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    typical = typical.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)

    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks = -(-most // SOURCES_AT_ONCE) or 1
    tasks = -(-shares.count() // TERM_ROWS) or 1
    points = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(tasks)).alias("task"))
    unused = groups.where("terms > 0").select("lang", "source", F.lit(b"").alias("term"), F.col("unused").alias("p"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))).alias("task"))
    points = points.union(unused).withColumn("block", F.pmod(F.xxhash64("source"), F.lit(blocks)))
    points = points.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    points = points.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    more = points.groupBy("lang", "task", "low", "high").applyInPandas(_partial_distances, "lang string, source string, item string, more long")
    more = more.groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    pairs = groups.join(others, "lang").where("source != item").join(more, ["lang", "source", "item"], "left")
    value = F.col("terms") * F.abs(F.col("unused") - F.col("other_unused")) + F.coalesce("more", zero)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value")).withColumn("rank", F.row_number().over(by_value))
    return pairs.union(typical)


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and which terms mark each of them."""
    return source_divergence(read(spark, folder, "documents"))
