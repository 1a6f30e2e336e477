import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import repeated_passages as rp


def brute(rows):
    """Remove byte by byte, in order of the documents' ids."""
    first, out = {}, []
    for doc, text in sorted(set(rows), key=lambda r: r[0]):
        data = (text or "").encode()
        for at in range(len(data) - 99):
            first.setdefault(data[at : at + 100], (doc, at))
        gone = np.zeros(len(data) + 2, bool)
        for at in range(len(data) - 99):
            if first[data[at : at + 100]] != (doc, at):
                gone[at + 1 : at + 101] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        out.append((doc, len(data), list(zip(edges[::2].tolist(), edges[1::2].tolist())), bytes(b for b, g in zip(data, gone[1:]) if not g)))
    return out


@pytest.fixture
def rows(rng):
    """Made-up texts with shared passages of about 100 bytes, edited copies and periodic stretches."""
    letters = np.array(list("abcdefgh éü\n"))
    write = lambda n: "".join(rng.choice(letters, n))
    passages = [write(int(n)) for n in rng.integers(80, 130, 12)]
    texts = []
    for i in range(150):
        parts = [write(int(rng.integers(0, 90))) for _ in range(4)]
        parts[1:1] = [passages[int(rng.integers(12))]]
        parts[3:3] = [passages[int(rng.integers(12))]]
        texts.append("".join(parts))
        if i % 5 == 0:
            at = int(rng.integers(len(texts[-1])))
            texts.append(texts[-1][:at] + "#" + texts[-1][at + 1 :])
    texts += ["", None, "x" * 99, "x" * 100, "x" * 101, "ab" * 300, "abc" * 500 + passages[0], texts[0], texts[0], passages[1], passages[1][:100]]
    return [(int(i) * 3 - 50, t) for i, t in zip(rng.permutation(len(texts)), texts)]


@pytest.mark.parametrize("hot", [4_096, 3])
def test_equals_removal_byte_by_byte(spark, rows, monkeypatch, hot):
    heads = rp._shared_heads
    if hot == 3:  # tasks get the function itself, so the limit has to travel with it
        def heads(batches):
            rp.HOT_COUNT = hot
            yield from original(batches)
        original = rp._shared_heads
        monkeypatch.setattr(rp, "_shared_heads", heads)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit("clash"), "bucket": F.lit(0)})
    got = rp.remove_repeats(df.repartition(5)).collect()
    assert sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in got) == brute(rows)


def test_repeated_rows_and_no_rows(spark):
    text = "".join(map(str, range(100)))
    df = spark.createDataFrame([(2, text), (2, text), (1, "short"), (None, "no id")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.kept), len(r.spans)) for r in rp.remove_repeats(df).collect()) == [(0, 5, 0), (1, 5, 0), (2, 190, 0), (2, 190, 0)]
    assert rp.remove_repeats(df.limit(0)).count() == 0


def test_a_repeated_phrase_is_found_wherever_it_stands(spark, rng):
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    write = lambda n: "".join(rng.choice(letters, n))
    rows = [(i, write(i) + write(int(rng.integers(3, 60))) * 8 + write(20)) for i in range(128)]
    rows += [(i, write(12) * 30) for i in range(128, 140)]
    got = rp.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in got) == brute(rows)


def test_long_texts_are_searched_in_pieces(spark, rows, monkeypatch):
    text = "".join(t or "" for _, t in rows)
    data = np.frombuffer(text.encode(), np.uint8)
    offsets = np.array([0, 50, 50, 9_000, len(data)])
    whole = rp.suffix_heads(data, offsets)
    monkeypatch.setattr(rp, "_PIECE", 1_000)
    text_, start, size, key = rp.suffix_heads(data, offsets)
    spread = lambda text, start, size, key: sorted(zip(np.repeat(text, size), rp._expanded(start, size)[0], np.repeat(key, size)))
    assert spread(text_, start, size, key) == spread(*whole)


def test_many_buckets(spark, rows, monkeypatch):
    for name, value in (("BUCKET_BYTES", 500), ("TASK_BYTES", 2_000), ("MAX_SPLITTERS", 7)):
        monkeypatch.setattr(rp, name, value)
    got = rp.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in got) == brute(rows)
