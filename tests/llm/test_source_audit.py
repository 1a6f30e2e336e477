import re
from collections import Counter

from pyspark.sql import functions as F

from gridcast.llm import source_audit as sa


def brute(rows, least):
    """Every share of every term in every group, compared one by one."""
    docs, n, groups = {}, {}, {}
    for text, lang, source in ((t or "", la or "", s or "") for t, la, s in rows):
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text)))
        docs.setdefault(lang, Counter()).update(terms.keys())
        n.setdefault((lang, source), Counter()).update(terms)
        groups.setdefault(lang, set()).add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, d in docs[lang].items() if d >= least]
        every = sum((n[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        p, q = {s: shares(n[lang, s]) for s in sources}, shares(every)
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if n[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


def result(spark, rows, **kw):
    df = spark.createDataFrame(rows, "text string, lang string, source string").withColumns({"term": F.lit("clash"), "n": F.lit(1), "doc_id": F.lit(None)})
    return sorted(tuple(r) for r in sa.source_divergence(df, **kw).collect())


def made_up_rows(rng):
    words = ["Apple", "éclair", "ÉCLAIR", "x1y", "don't", "日本", "ß", *(f"{'abcdefghij'[i % 10]}{'klmnop'[i % 6]}" for i in range(30))]
    rows = [(" ".join(rng.choice(words, int(rng.integers(1, 40)))), str(rng.choice(["en", "de"])), f"s{rng.integers(5)}") for _ in range(300)]
    rows += [("same old text Apple", "en", f"s{i % 3}") for i in range(70)] + [rows[0]] * 3
    return rows + [(None, "en", "silent"), ("", None, None), (" 12 ", "de", None), ("apple", None, "s1"), ("word " * 30_000, "en", "s1")]


def test_audit_equals_a_dense_comparison(spark, rng, monkeypatch):
    rows = made_up_rows(rng)
    assert result(spark, rows) == brute(rows, 30)
    for name, value in (("SOURCES_AT_ONCE", 2), ("TERM_ROWS", 40), ("PIECE_BYTES", 100), ("HELD_TERMS", 50), ("HELD_BYTES", 2_000)):
        monkeypatch.setattr(sa, name, value)
    assert result(spark, rows, min_documents=2) == brute(rows, 2)


def test_no_vocabulary_and_no_rows(spark):
    assert result(spark, [("a b", "en", "x"), ("c", "en", "y")]) == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]
    assert result(spark, []) == []
