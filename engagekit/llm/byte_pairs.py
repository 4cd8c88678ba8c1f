"""Byte-level BPE encoding and decoding of whole texts, cut at forced boundaries.

Two neighbouring bytes that stand together inside no token of the vocabulary are
never merged, so a text may be cut between them. Where such a pair also opens a
run of white space, the tokenizer's own word pattern breaks there too, and the
fragments encode exactly as they do inside the text. Each distinct fragment of a
batch is encoded once, and the ids are put together again in text order.

Defined results: a NULL text is empty and has no ids; special tokens written out
in a text become their ids, as the tokenizer does by default; texts of any length
are encoded whole; repeated rows are encoded alike.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from engagekit.llm.tables import free_name, read
from engagekit.llm.words import free_unused_memory, span_hashes, text_bytes, text_slices


# How byte-level vocabularies split text into words before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters of white space in a row that are kept from the word pattern.
LONG_SPACE = 1000
_LONG_SPACE = re.compile(f"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_SPACE},}}")


class BytePairCoder:
    """A byte-level BPE tokenizer file with the table of byte pairs its tokens hold."""

    def __init__(self, path: str, remembered: int = 60_000):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        # Byte-level vocabularies write each byte as one printable character: visible
        # bytes as themselves, the others as the characters from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        ordered = [bytes([b]) for b in range(256)] + [bytes(byte_of[c] for c in a + b) for a, b in merges]
        ordered += [text.encode() for text in special]
        self.ids = np.array([special.get(t.decode("utf-8", "replace"), vocabulary.get(t)) for t in ordered], np.uint32)
        self.special = {text: len(ordered) - len(special) + i for i, text in enumerate(special)}
        self.special_texts = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=WORDS, special_tokens=self.special,
            mergeable_ranks={t: i for i, t in enumerate(ordered[:len(ordered) - len(special)])})
        self.token_bytes = dict(zip(self.ids.tolist(), ordered, strict=True))
        self.joined = np.zeros((256, 256), dtype=bool)
        for token in ordered:
            pairs = np.frombuffer(token, dtype=np.uint8)
            self.joined[pairs[:-1], pairs[1:]] = True
        self.seen: dict[str, bytes] = {}
        self.remembered = remembered

    def forget(self) -> None:
        """Give back the memory of remembered fragments; the coder itself stays with the worker."""
        self.seen.clear()
        free_unused_memory()

    def _ranks(self, fragment: str) -> bytes:
        found = self.seen.get(fragment)
        if found is None:
            found = array("I", self._merged(fragment)).tobytes()
            if len(fragment) < 50:
                self.seen[fragment] = found
        return found

    def _merged(self, fragment: str) -> list[int]:
        if len(fragment) < LONG_SPACE and not any(text in fragment for text in self.special):
            return self.encoding.encode_ordinary(fragment)
        found = []
        for part in self.special_texts.split(fragment):
            found += [self.special[part]] if part in self.special else self._words(part)
        return found

    def _words(self, text: str) -> list[int]:
        # A word pattern that looks back over very much white space runs out of stack, so such runs are cut out
        # here as the pattern would: up to the last character, unless the text ends with them.
        found, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            found += self.encoding.encode_ordinary(text[at:run.start()])
            found += self.encoding._encode_single_piece(text[run.start():end])
            at = end
        return found + self.encoding.encode_ordinary(text[at:])

    def fragments(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where fragments start: at each text and at each forced boundary before white space."""
        space = (data == 32) | (data - np.uint8(9) < 5)
        opens = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        opens = opens[~self.joined[data[opens - 1], data[opens]]]
        starts = np.zeros(len(data), dtype=bool)
        starts[opens] = True
        starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(starts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (n + 1 entries)."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        starts = self.fragments(data, offsets)
        lengths = np.diff(np.append(starts, len(data)))
        _, first, which = np.unique(span_hashes(data, starts, lengths), return_index=True, return_inverse=True)
        raw = data.tobytes()
        distinct = [raw[a:a + n].decode() for a, n in zip(starts[first].tolist(), lengths[first].tolist(), strict=True)]
        if len(self.seen) > self.remembered:
            self.seen.clear()
        coded = list(map(self._ranks, distinct))
        sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // 4
        pool = self.ids[np.frombuffer(b"".join(coded), dtype=np.uint32)]
        # The ids of fragment k stand in the pool from its distinct form's place on.
        counts = sizes[which]
        ends = np.cumsum(counts)
        shift = (np.cumsum(sizes) - sizes)[which] - (ends - counts)
        ids = pool[np.arange(ends[-1]) + np.repeat(shift, counts)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def _coder(path: str) -> BytePairCoder:
    return BytePairCoder(path)


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` as an array in column ``ids``."""
    ids = free_name(docs, ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, text, 2 << 20):
                found, starts = _coder(tokenizer_path).encode(batch[text])
                column = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found.view(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, ids])
        _coder(tokenizer_path).forget()

    return docs.mapInArrow(run, f"{_schema(docs)}, `{ids}` array<int>")


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def round_trips(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text encoded and decoded again: number of ids and digests of the ids and of the decoded text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokenizer_path)
        for whole in batches:
            for batch in text_slices(whole, text, 2 << 20):
                found, starts = coder.encode(batch[text])
                rows = [found[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch[key], pa.array(np.diff(starts)),
                    pa.array([hashlib.sha256(r.astype("<u4").tobytes()).hexdigest() for r in rows]),
                    pa.array([hashlib.sha256(coder.decode(r).encode()).hexdigest() for r in rows])],
                    [key, "n_tokens", "ids_sha256", "decoded_sha256"])
        coder.forget()

    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {dict(docs.dtypes)[key]}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_as_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded with the byte-level vocabulary of 50,257 tokens."""
    return round_trips(read(spark, tables_dir, "documents"), tokenizer_file())
