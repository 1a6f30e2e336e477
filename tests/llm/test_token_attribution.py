import pytest
from tokenizers import Tokenizer

from gridcast.llm import token_attribution as ta
from gridcast.llm.wordwise import tokenizer_file

TEXTS = ["One line\nand another, été!\n\n\n  third", None, "", "no end", "\n\nx\n", "日本語 text 😀\nz"]


def expected(text, spans, rule):
    """Count token by token, from the tokenizer's ids and the bytes they stand for."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    at, tokens = 0, []
    for i in tokenizer.encode(text, add_special_tokens=False).ids:
        size = len(tokenizer.id_to_token(i))
        tokens.append(range(at, at + size))
        at += size
    byte = [len(text[:i].encode()) for i in range(len(text) + 1)]
    share = {"first": lambda t, s: t[0] in s, "last": lambda t, s: t[-1] in s, "shared": lambda t, s: len(set(t) & set(s)) / len(t)}[rule]
    return len(tokens), [sum(share(t, range(byte[a], byte[b])) for t in tokens) for a, b in spans]


@pytest.mark.parametrize("rule", ta.RULES)
def test_lines_and_given_sections(spark, rule):
    path, rows = tokenizer_file("byte_bpe_50k.json"), []
    for i, text in enumerate(TEXTS):
        n = len(text or "")
        rows.append((i, text, [(0, n // 3), (n // 3, n), (n // 2, n + 5)] if i != 3 else None))
    df = spark.createDataFrame(rows, "doc_id long, text string, parts array<struct<start:int,end:int>>")
    for got in ta.section_tokens(df, path, "parts", rule).collect():
        text, spans = rows[got.doc_id][1] or "", [(a, min(b, len(rows[got.doc_id][1] or ""))) for a, b in rows[got.doc_id][2] or []]
        n, counts = expected(text, spans, rule)
        assert got.n_tokens == n and got.section_tokens == pytest.approx(counts)
    for got in ta.section_tokens(df, path, rule=rule).collect():
        text, spans = rows[got.doc_id][1] or "", []
        for line in text.splitlines(keepends=True):
            start = spans[-1][1] if spans else 0
            spans.append((start, start + len(line)))
        n, counts = expected(text, spans, rule)
        assert got.section_tokens == pytest.approx(counts) and sum(got.section_tokens) == pytest.approx(n)
    assert ta.section_tokens(df.limit(0), path).count() == 0
