"""Encode texts with a subword tokenizer, each different word once.

Tokenizers of running text never join a character with the white space after it, so a text may be
cut before such white space and its parts encoded apart.  A worker keeps the ids of parts it has met,
which saves most of the work: words repeat far more than texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from itertools import chain, compress
from operator import not_

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from gridcast.llm.bytehash import BYTE_BASE, mix, window_hashes

# Parts that a worker remembers; beyond this it starts anew.
REMEMBERED_PARTS = 2_000_000

# Parts encoded in one call of the tokenizer.
PARTS_PER_CALL = 8_000

# Parts joined to one text for the tokenizer.
PARTS_PER_TEXT = 16

# First bytes of characters among which some are white space outside ASCII.
_DOUBTFUL = np.zeros(256, bool)
_DOUBTFUL[[0xC2, 0xE1, 0xE2, 0xE3]] = True


class WordwiseEncoder:
    """``encode`` takes texts and returns their ids end to end and how many each has.

    It must encode a text like its parts.  ``cuts`` holds the white-space bytes before which a text
    may be cut.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], cuts: bytes = b" \n", remembered_parts: int = REMEMBERED_PARTS):
        self._encode, self._limit = encode, remembered_parts
        self._is_cut = np.zeros(256, bool)
        self._is_cut[list(cuts)] = True
        self._forget()

    def _forget(self) -> None:
        self._keys, self._starts, self._counts = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a run of texts (UTF-8 bytes end to end), and each text's bounds among them."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = self._part_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        codes, keys = pd.factorize(mix(window_hashes(data, starts, ends, BYTE_BASE)))
        at = self._find(keys)
        if (at < 0).any():
            if len(self._keys) > self._limit:
                self._forget()
                at[:] = -1  # the known parts of these texts are learned again as well
            new = np.flatnonzero(at < 0)
            example = np.empty(len(keys), np.int64)
            example[codes] = np.arange(len(codes))
            self._learn(keys[new], data, starts[example[new]], ends[example[new]])
            at = self._find(keys)
        first, count = self._starts[at][codes], self._counts[at][codes]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self._ids[np.repeat(first - before[:-1], count) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, offsets)]

    def _part_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self._is_cut[data[1:]] & (data[:-1] > 32)
        far = np.flatnonzero(cut[1:-1] & (data[:-1] >= 128)) + 1
        lead = data[np.maximum(far - 2, 0)]
        for back in (3, 4):
            lead = np.where(lead >= 192, lead, data[np.maximum(far - back, 0)])
        cut[far[_DOUBTFUL[lead]]] = False
        cut[offsets[:-1]] = True
        return np.flatnonzero(cut[:-1])

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is remembered, or -1."""
        if not len(self._keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, at, -1)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        found = []
        for at in range(0, len(keys), PARTS_PER_CALL):
            span = slice(at, at + PARTS_PER_CALL)
            found.append(self._encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[span].tolist(), ends[span].tolist(), strict=True)]))
        fresh, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        all_keys = np.concatenate([self._keys, keys])
        order = np.argsort(all_keys, kind="stable")
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(counts) - counts])[order]
        self._counts = np.concatenate([self._counts, counts])[order]
        self._keys, self._ids = all_keys[order], np.concatenate([self._ids, fresh])


_ENCODERS: dict[tuple, object] = {}


def remembered(build: Callable[..., object], *about: object):
    """``build(*about)``, once in each worker process."""
    key = (build.__module__, build.__qualname__, *about)
    if key not in _ENCODERS:
        _ENCODERS[key] = build(*about)
    return _ENCODERS[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def end_to_end(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and the length of each."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(counts.sum())), counts


def token_sizes(path: str) -> np.ndarray:
    """The length in bytes of the text of every id of a byte-level tokenizer file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    sizes = {i: len(piece) for piece, i in spec["model"]["vocab"].items()}  # a letter stands for each byte
    sizes |= {t["id"]: len(t["content"].encode()) for t in spec["added_tokens"]}
    return np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])


def byte_bpe_encoder(path: str) -> WordwiseEncoder:
    """An encoder for a byte-level BPE tokenizer file of the tokenizers library."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
    tokenizer, sizes = Tokenizer.from_file(path), token_sizes(path)

    def ids_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return end_to_end([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A call costs less for a few parts joined again; the bytes of the tokens show where each ends.
        joins = [t[0] in " \n" and not t[-1].isspace() for t in texts]
        parts, alone = (list(compress(texts, flags)) for flags in (joins, map(not_, joins)))
        ids, _ = ids_of(["".join(parts[i : i + PARTS_PER_TEXT]) for i in range(0, len(parts), PARTS_PER_TEXT)])
        ends = np.cumsum([len(t.encode()) for t in parts], dtype=np.int64)
        bounds = np.searchsorted(np.cumsum(sizes[ids]), ends, side="right")
        rest, rest_counts = ids_of(alone)
        counts = np.concatenate([np.diff(bounds, prepend=0), rest_counts])
        starts = np.cumsum(counts) - counts
        order = np.argsort(np.argsort(~np.array(joins), kind="stable"))  # where each text's ids are now
        counts, starts = counts[order], starts[order]
        before = np.cumsum(counts) - counts
        return np.concatenate([ids, rest])[np.repeat(starts - before, counts) + np.arange(counts.sum())], counts

    return WordwiseEncoder(encode)
