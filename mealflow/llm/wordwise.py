"""Tokenizing many texts with one word memory.

Byte-pair encoders of the ``tokenizers`` library encode each word on its own, so a
word met before need not be encoded again. ``WordwiseEncoder`` cuts texts where the
library itself always starts a new word, encodes each distinct word once with the
library, and puts the ids together with numpy. The ids equal those of ``encode``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words remembered by one Python worker; beyond it only those of the texts at hand are kept.
MAX_WORDS = 600_000
#: Words handed to the library as one string.
JOINED = 64
#: Bytes of text encoded at once, unless one text is longer.
SLICE_BYTES = 8 << 20
#: Marks that start a new token after a letter or digit in byte-level patterns.
MARKS = b".,;:!?"


def _table(*kinds: tuple[int, Iterable[int]]) -> bytes:
    """Which bits each of the 256 bytes carries."""
    out = np.zeros(256, np.uint8)
    for bit, values in kinds:
        out[list(values)] |= bit
    return out.tobytes()


# Cuts are found from neighbouring bytes of UTF-8. Bit 1 allows one between a visible character
# and white space, bit 2 one between a letter or digit and a mark.
_TAILS = range(0x80, 0xC0)
#: A character's last byte; those that also end some white space, such as U+00A0 or U+2003, carry no bit.
_LAST = _table(
    (1, range(0x21, 0x7F)), (2, b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (1, set(_TAILS) - {*range(0x80, 0x8F), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF}))
#: First and second byte of a character of two: none is white space from U+00C0 on, and
#: Latin and Cyrillic ones are letters but for the signs U+00D7 and U+00F7.
_FIRST = _table((1, range(0xC3, 0xE0)), (2, [*range(0xC3, 0xCA), 0xD0, 0xD1]))
_SECOND = _table((1, _TAILS), (2, set(_TAILS) - {0x97, 0xB7}))
#: First bytes of characters that are surely visible.
_VISIBLE = np.frombuffer(_table((1, [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])), bool)
_SPACE = _table((1, b" "))
_SPACE_OR_MARK = _table((1, b" \n"), (2, MARKS))
#: A space and visible characters, none of which could join a neighbour.
SPACED = re.compile(r" [!-~À-ÖØ-öø-ɏ]+").fullmatch


class WordwiseEncoder:
    """Encodes texts into flat ids and offsets; built once per Python worker."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Without a space-dropping split, a space belongs to the word after it and
        # runs of white space are words of their own.
        self.spaces_count = bool(self.tokenizer.encode("  ", add_special_tokens=False).ids)
        self.memory: dict[str, bytes] = {}
        # The library always cuts a text at a special token, so one between two words
        # keeps them apart while many words are encoded in one call.
        added = self.tokenizer.get_added_tokens_decoder()
        plain = {i: t.content for i, t in added.items() if t.special and not (t.lstrip or t.rstrip or t.single_word)}
        self.mark, self.mark_text = next(iter(plain.items()), (None, ""))
        first = self.tokenizer.pre_tokenizer
        self.divisible = (
            self.tokenizer.normalizer is None and isinstance(first, pre_tokenizers.ByteLevel)
            and first.use_regex and not first.add_prefix_space
            and not any(t.lstrip or t.rstrip or t.single_word or re.search(r"[.,;:!?\n ]", t.content) for t in added.values()))
        # In byte-level vocabularies the sign "\u0120" stands for a space.
        self.opens = np.zeros(0, bool)
        if self.divisible:
            vocabulary = self.tokenizer.get_vocab()
            self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
            self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def _encoded(self, words: list[str]) -> list[bytes]:
        """The ids of words not met before."""
        if self.mark is None or any(self.mark_text in w for w in words):
            coded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
            return [np.array(x.ids, dtype="<u4").tobytes() for x in coded]
        out = []
        joined = [self.mark_text.join([*words[i : i + JOINED], ""]) for i in range(0, len(words), JOINED)]
        for coded in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(coded.ids, dtype="<u4")
            flat, start = ids.tobytes(), 0
            for end in (np.flatnonzero(ids == self.mark) * 4).tolist():
                out.append(flat[start:end])
                start = end + 4
        return out

    def _encoded_with_space(self, words: list[str]) -> list[bytes]:
        """As ``_encoded``, for words whose only space is their first character: it shows where each begins."""
        out = []
        joined = ["".join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)]
        for coded in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(coded.ids, dtype="<u4")
            flat, edges = ids.tobytes(), [*(np.flatnonzero(self.opens[ids]) * 4).tolist(), len(ids) * 4]
            out += [flat[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        return out

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        memory = self.memory
        if len(memory) > MAX_WORDS:
            # Words that come up again are worth keeping.
            self.memory = memory = {w: memory[w] for w in words if w in memory}
        new = [w for w in words if w not in memory]
        if self.divisible:
            spaced = [w for w in new if SPACED(w)]
            memory.update(zip(spaced, self._encoded_with_space(spaced), strict=True))
            new = [w for w in new if w not in memory]
        if new:
            memory.update(zip(new, self._encoded(new), strict=True))
        return [memory[w] for w in words]

    def _edges(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words start in the bytes of texts that start at ``bounds``, and the end."""
        raw = data.tobytes()
        last, first, second, following = (
            np.frombuffer(raw.translate(table), np.uint8)
            for table in (_LAST, _FIRST, _SECOND, _SPACE_OR_MARK if self.divisible else _SPACE))
        cut = np.zeros(len(data) + 1, np.uint8)
        cut[1:-1] = last[:-1] & following[1:]
        cut[2:-1] |= first[:-2] & second[1:-1] & following[2:]
        if self.divisible:
            # A single line break is a word of its own.
            after = np.flatnonzero(data[:-1] == 10)
            after = after[cut[after] > 0] + 1
            cut[after[_VISIBLE[data[after]]]] = 1
        cut[bounds] = 1
        return np.flatnonzero(cut)

    def _words_of(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The ids of each distinct word, the words that make up all texts, and where each text starts in them (and the end)."""
        texts = texts.cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        edges = self._edges(data, bounds)
        words = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        known = self._ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        return known, np.asarray(coded.indices), np.searchsorted(edges, bounds)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        if not len(texts):
            return np.zeros(0, np.int64)
        known, where, begins = self._words_of(texts)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        return np.diff(np.concatenate([[0], np.cumsum(sizes[where])])[begins])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts in them (and the end)."""
        if not len(texts):
            return np.zeros(0, "<u4"), np.zeros(1, np.int64)
        known, where, begins = self._words_of(texts)
        flat = np.frombuffer(b"".join(known), dtype="<u4")
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(sizes) - sizes
        sizes, starts = sizes[where], starts[where]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = flat[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[begins]


@lru_cache(maxsize=4)
def encoder(path: str) -> WordwiseEncoder:
    """The worker's encoder of a tokenizer file; it outlives single tasks."""
    return WordwiseEncoder(path)


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of token ids of each text; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        sizes = [encoder(tokenizer_path).count(rows["text"]) for rows in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))

    return count(F.coalesce(text, F.lit("")))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)).astype(np.int64)
    run = np.cumsum(lengths) // size
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)
