"""Token ids of whole texts with a public byte-level BPE tokenizer file."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from landfall.llm.words import PIECE_BYTES, range_hashes, text_bytes

MAX_REMEMBERED = 500_000  # about 40 bytes each
WORDS_IN_CALL = 256

_SPACE, _NEWLINE = 32, 10
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
# Bytes that white space begins with: ASCII, and the first ones of longer characters.
_MAY_BE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, _SPACE, 0xC2, 0xE1, 0xE2, 0xE3])


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes whole columns of texts, each distinct word once.

    A byte-level BPE never joins what stands before a single space with the
    word behind it, nor letters with what isn't one, so texts are cut there and
    the parts encoded alone.  Their ids are remembered by a 64-bit hash, for up
    to ``MAX_REMEMBERED`` of them.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.begins_word[[number for token, number in vocabulary.items() if token.startswith("Ġ")]] = True
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)  # in order, each with the place and number of its ids
        self.starts = self.counts = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the id ``end``, and every text's bounds among them; null is empty."""
        data, bounds = text_bytes(texts)
        begins, ends = _words(data, bounds)
        hashes = _hashes(data, begins, ends)
        found, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(found, data, begins[first], ends[first])
        place = np.searchsorted(self.keys, found)[word]
        word_bounds = np.searchsorted(begins, bounds)
        closing = word_bounds[1:]
        starts = np.insert(self.starts[place] + 1, closing, 0)
        counts = np.insert(self.counts[place], closing, 1)
        ids = np.concatenate([np.array([end], dtype=np.uint32), self.ids])
        reached = np.concatenate([[0], np.cumsum(counts)])
        taken = ids[np.repeat(starts - reached[:-1], counts) + np.arange(reached[-1])]
        return taken, reached[word_bounds + np.arange(len(word_bounds))]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> None:
        """Encode those of some distinct words that aren't known."""
        unknown = np.flatnonzero(~np.isin(hashes, self.keys, assume_unique=True))
        if len(self.keys) + len(unknown) > MAX_REMEMBERED:
            self.forget()
            unknown = np.arange(len(hashes))
        if not len(unknown):
            return
        begins, ends = begins[unknown], ends[unknown]
        spaces = np.concatenate([[0], np.cumsum(data == _SPACE)])
        plain = (data[begins] == _SPACE) & (spaces[ends] - spaces[begins] == 1)
        groups = [(np.flatnonzero(plain)[k:k + WORDS_IN_CALL]) for k in range(0, int(plain.sum()), WORDS_IN_CALL)]
        groups += [np.array([k]) for k in np.flatnonzero(~plain)]
        texts = [_joined(data, begins[g], ends[g]) for g in groups]
        ids, counts = [], np.zeros(len(unknown), dtype=np.int64)
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            tokens = np.array(encoded.ids, dtype=np.uint32)
            # Words with one space each, in front, are parted again by the tokens that begin with a space.
            starts = np.flatnonzero(self.begins_word[tokens]) if plain[group[0]] else np.zeros(1, dtype=np.int64)
            if len(starts) != len(group):
                raise ValueError("this tokenizer doesn't part words at single spaces")
            counts[group] = np.diff(np.append(starts, len(tokens)))
            ids.append(tokens)
        order = np.concatenate(groups)
        starts = np.empty(len(unknown), dtype=np.int64)
        starts[order] = len(self.ids) + np.cumsum(counts[order]) - counts[order]
        place = np.searchsorted(self.keys, hashes[unknown])
        self.keys = np.insert(self.keys, place, hashes[unknown])
        self.starts, self.counts = np.insert(self.starts, place, starts), np.insert(self.counts, place, counts)
        self.ids = np.concatenate([self.ids, *ids])


def _joined(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> str:
    """Some stretches of UTF-8 text, one after the other."""
    sizes = ends - begins
    places = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return data[places].tobytes().decode()


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where texts may be cut: at their beginnings, before each single space with a word behind it, and around a run of letters."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[:-2] = (data[:-1] == _SPACE) & ~_MAY_BE_SPACE[data[1:]] if len(data) > 1 else False
    last = bounds[1:-1]
    cut[last[last > 0] - 1] &= False  # a space that ends a text has nothing behind it
    letter = _LETTER[data]
    cut[1:-1] |= letter[:-1] & ~letter[1:] & (data[1:] < 128)
    # Of several line breaks, the last is a token of its own only if letters follow, so these stay together.
    cut[2:-1] |= (data[:-2] < 128) & ~_MAY_BE_SPACE[data[:-2]] & (data[1:-1] == _NEWLINE) & letter[2:]
    cut[bounds[:-1]] = True
    cut[-1] = False
    begins = np.flatnonzero(cut)
    return begins, np.append(begins[1:], len(data))[:len(begins)]


def _hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every word, in pieces, so that memory doesn't grow with the text."""
    found = np.zeros(len(begins), dtype=np.uint64)
    low = 0
    while low < len(begins):
        start = begins[low]
        high = int(np.searchsorted(ends, start + PIECE_BYTES, side="right"))
        if high <= low:  # one very long word
            high = low + 1
            found[low] = xxhash.xxh3_64_intdigest(data[start:ends[low]].tobytes())
        else:
            codes = data[start:ends[high - 1]].astype(np.uint64) + np.uint64(1)
            found[low:high] = range_hashes(codes, begins[low:high] - start, ends[low:high] - start)
        low = high
    return found
