import heapq
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm import token_archive as ta
from gridcast.llm.wordwise import byte_bpe_encoder, remembered, tokenizer_file

# Texts made up for the test, with white space of all kinds around words.
TEXTS = ["", None, "a  b\n\n c \t d", "<|endoftext|> x <|endoftext|>y", "　 wide  space 中文 字", "don't 12 3a!?", " lead trail ", "word " * 30_000, "x" * 5_000, "a  b\n\n c \t d"]


def huffman_cost(counts):
    heap, total = [int(c) for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        total += pair
        heapq.heappush(heap, pair)
    return total


def test_code_lengths_are_best_and_limited(rng):
    counts = rng.integers(0, 1000, 300)
    lengths = ta.code_lengths(counts)
    assert (counts * lengths.astype(int)).sum() == huffman_cost(counts)
    steep = 2 ** np.arange(40)
    limited = ta.code_lengths(steep, 8)
    assert limited.max() == 8 and (0.5 ** limited.astype(float)).sum() == 1


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("symbols", [1, 2, 3000])
def test_blocks_round_trip(rng, n, symbols):
    ids = (rng.pareto(1, n) * 3).astype(int) % symbols
    book = ta.Codebook(ta.code_lengths(np.bincount(ids, minlength=symbols) + 1))
    bits, checkpoints = book.encode(ids, book.codes())
    assert (book.decode(bits, checkpoints, n, book.table()) == ids).all()


def test_texts_stay_right_when_known_parts_are_forgotten():
    encoder = byte_bpe_encoder(path := tokenizer_file("byte_bpe_50k.json"))
    encoder._limit, tokenizer = 3, Tokenizer.from_file(path)
    for text in ("one two three four five", "two six four", "six one seven"):  # each has known and new words
        data = np.frombuffer(text.encode(), np.uint8)
        assert encoder.encode(data, np.array([0, len(data)]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_archive_holds_the_tokenizer_s_ids(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    ids = [7 * i % 10 or None for i in range(len(TEXTS))]
    df = spark.createDataFrame(list(zip(ids, TEXTS)), "doc_id long, text string").withColumn("part", F.lit("clash"))
    blocks, book = ta.write_token_archive(df, lambda: remembered(byte_bpe_encoder, path))
    got = [tuple(r) for r in ta.read_token_archive(blocks, book).orderBy("doc_id").collect()]
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc, text in sorted(zip(ids, TEXTS), key=lambda r: r[0] or -1):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected
    blocks, book = ta.write_token_archive(df.limit(0), lambda: remembered(byte_bpe_encoder, path))
    assert ta.read_token_archive(blocks, book).count() == 0
