import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from gridcast.llm import sentencepiece_backend as sb
from gridcast.llm.wordwise import tokenizer_file

TEXTS = ["Hello  world,\n\n  the été 日本語 \t end ", None, "", " lead", "a▁b", "word " * 20_000, "x" * 3_000, "Hello  world,\n\n  the été 日本語 \t end "]


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """A tiny unigram model put together by hand for the test."""
    model = ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = sb.UNIGRAM, True
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.escape_whitespaces = True, True
    model.normalizer_spec.remove_extra_whitespaces = True
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{i:02X}>", 0.0, 6) for i in range(256))]
    pieces += [(p, -s, 1) for p, s in {"▁": 3, "▁the": 2.5, "th": 4, "e": 3.1, "h": 5, "t": 5, "▁w": 3.5, "or": 3.2, "wor": 4.1, "ld": 3, "d": 4, "l": 4, "o": 4, "r": 4.4}.items()]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_ids_equal_the_library_s_and_decode(spark, kind, unigram_file):
    path = tokenizer_file("piece_bpe_32k.model") if kind == "bpe" else unigram_file
    judge = SentencePieceProcessor(model_file=path)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = sb.encode_pieces(df, path)
    texts = {r.doc_id: r.text for r in sb.decode_pieces(encoded, path).collect()}
    for r in encoded.collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == judge.encode(text) and r.n_tokens == len(r.ids)
        assert r.round_trip == ("▁" not in text)
        assert texts[r.doc_id] == judge.decode(r.ids)
        assert r.agrees
    assert sb.encode_pieces(df.limit(0), path).count() == 0


def test_a_difference_is_reported_and_settled(monkeypatch):
    codec = sb.PieceCodec(tokenizer_file("piece_bpe_32k.model"))
    right = codec._judge
    monkeypatch.setattr(codec, "_judge", type("Other", (), {"encode": lambda self, texts, num_threads: [[7, 8] if t == "odd" else right.encode(t) for t in texts]})())
    data = np.frombuffer(b"an odd word", np.uint8)
    ids, _, agrees = codec.encode(*codec.prepare(np.concatenate([data, data[:2]]), np.array([0, 11, 13])))
    assert agrees.tolist() == [False, True] and {7, 8} <= set(ids.tolist())
