"""Byte-pair encoding and decoding that reuses text chunks shared by documents.

A rolling hash over the last bytes of text decides where chunks end, so a passage that
occurs in many documents falls into the same chunks wherever it stands. Each Python
worker encodes a chunk once and remembers its ids. A chunk border may cut a word, which
changes its ids; the words at each join are therefore encoded again, from the last white
space before the join to the first after it, where both sides agree with the whole text.

Documents are not moved between tasks: a chunk that is frequent enough to matter is soon
known to every worker, and no group of copies ever meets in one task.

This serves tokenizers that drop white space, so that no token spans it. Null texts count
as empty; empty texts have no ids. Every row gives one row, repeated ids included.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealflow.llm.wordwise import encoder, slices

WINDOW = 16
#: A chunk ends where this many low bits of the hash are zero: 1,024 bytes on average.
MASK_BITS = 10
#: Bytes of chunks and ids remembered by one worker; beyond it the memory starts afresh.
MEMORY_BYTES = 64 << 20
SPACES = b" \t\n\r"
RESULT = "doc_id BIGINT, ids BINARY, decoded STRING"


def chunk_ends(data: np.ndarray, mask_bits: int = MASK_BITS) -> np.ndarray:
    """Ends of chunks in a run of bytes, never inside a character."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    hashed = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    hashed ^= hashed >> np.uint32(15)
    factor, span = 0x01000193, 1
    while span < WINDOW:  # from the hash of a window to that of twice its length
        hashed[span:] += hashed[:-span] * np.uint32(factor)
        factor, span = factor * factor & 0xFFFFFFFF, span * 2
    hashed ^= hashed >> np.uint32(16)
    ends = np.flatnonzero((hashed & np.uint32((1 << mask_bits) - 1)) == 0) + 1
    ends = ends[ends < len(data)]
    return ends[(data[ends] & 0xC0) != 0x80]


class ChunkEncoder:
    """Encodes texts through remembered chunks; built once per Python worker."""

    def __init__(self, path: str):
        self.words = encoder(path)
        if self.words.spaces_count:
            raise ValueError("chunks can only be joined for tokenizers that drop white space")
        self.tokenizer = self.words.tokenizer
        self.memory: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        self.used = 0

    def _learn(self, chunks: list[bytes]) -> None:
        """Remember each chunk as its first part word, the ids between, and its last part word."""
        if self.used > MEMORY_BYTES:
            self.memory, self.used = {}, 0
        new = [c for c in dict.fromkeys(chunks) if c not in self.memory]
        cut, inner = [], []
        for chunk in new:
            marks = [p for s in SPACES if (p := chunk.find(s)) >= 0]
            if not marks:
                self.memory[chunk] = None  # within one word
                continue
            first, last = min(marks), max(chunk.rfind(s) for s in SPACES)
            cut.append((chunk, chunk[:first], chunk[last + 1 :]))
            inner.append(chunk[first : last + 1].decode())
        ids, starts = self.words.encode(pa.array(inner, pa.string()))
        flat, edges = ids.tobytes(), (starts * 4).tolist()
        for (chunk, head, tail), a, b in zip(cut, edges, edges[1:], strict=False):
            self.memory[chunk] = head, flat[a:b], tail
            self.used += 2 * len(chunk) + b - a + 300

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds -= bounds[0]
        edges = np.union1d(bounds, chunk_ends(data))
        raw, at = data.tobytes(), edges.tolist()
        chunks = [raw[a:b] for a, b in zip(at, at[1:], strict=False)]
        self._learn(chunks)
        rows = np.searchsorted(edges, bounds).tolist()
        pieces: list[list[bytes | int]] = []
        joins: dict[bytes, int] = {}
        for a, b in zip(rows, rows[1:], strict=False):
            own: list[bytes | int] = []
            word = b""
            for chunk in chunks[a:b]:
                if (known := self.memory[chunk]) is None:
                    word += chunk
                    continue
                head, ids, tail = known
                if word or head:
                    own.append(joins.setdefault(word + head, len(joins)))
                own.append(ids)
                word = tail
            if word:
                own.append(joins.setdefault(word, len(joins)))
            pieces.append(own)
        ids, starts = self.words.encode(pa.array([w.decode() for w in joins], pa.string()))
        flat, cut = ids.tobytes(), (starts * 4).tolist()
        return [b"".join([p if isinstance(p, bytes) else flat[cut[p] : cut[p + 1]] for p in own]) for own in pieces]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(x, "<u4").tolist() for x in ids], skip_special_tokens=False)


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ids (unsigned 32-bit, little-endian) and the text decoded from them."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = chunk_encoder(tokenizer_path)
        for batch in batches:
            for rows in slices(batch, "text", 4 << 20):
                ids = own.encode(rows["text"])
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(ids, pa.binary()), pa.array(own.decode(ids), pa.string())], ["doc_id", "ids", "decoded"])

    return texts.mapInArrow(run, RESULT)
