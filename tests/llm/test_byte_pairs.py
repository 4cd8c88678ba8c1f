"""Byte-pair ids against the tokenizers library; the texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import struct

import pyarrow as pa
from tokenizers import Tokenizer

from engagekit.llm.byte_pairs import BytePairCoder, encode, round_trips, tokenizer_file

PIECES = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "　", "'s", "'", "'ll", "a", "B", "the", "é", "中", "🙂", "12", "!",
          "%%%", "###", ".", "<|endoftext|>", "\0", "\x1f", "\x85", "ſ", "½", "$"]


def texts(n=4000):
    rng = random.Random(4)
    return [None, "", " " * 900, "a" * 3000] + ["".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(n)]


def test_ids_and_texts_equal_the_library(spark):
    library, coder, rows = Tokenizer.from_file(tokenizer_file()), BytePairCoder(tokenizer_file()), texts()
    ids, first = coder.encode(pa.array(rows))
    for text, a, b in zip(rows, first[:-1], first[1:], strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[a:b].tolist() == expected, repr(text)
        assert coder.decode(ids[a:b]) == library.decode(expected, skip_special_tokens=False) == (text or "")


def test_very_long_white_space():
    library, coder = Tokenizer.from_file(tokenizer_file()), BytePairCoder(tokenizer_file())
    rows = [before + space * (n // len(space)) + after for n in (999, 1001, 5000) for space in (" ", "\n", " \t", "\xa0", "　", "\x85 ")
            for before in ("", "a", "é.", "\x1c") for after in ("", "b", "\nb", ".", "\x1c", "<|endoftext|>")]
    rows += [" " * 2_000_000, "two" + " " * 2_000_000 + "words", "=" * 100_000]
    ids, first = coder.encode(pa.array(rows))
    for text, a, b in zip(rows, first[:-1], first[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, (text[:3], len(text), text[-3:])


def test_tables(spark):
    rows = [(1, "two words", 5), (1, "two words", 5), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    library = Tokenizer.from_file(tokenizer_file())
    found = encode(docs, tokenizer_file()).collect()
    assert sorted(found) == sorted((*r, library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows)
    digests = {r.doc_id: r for r in round_trips(docs, tokenizer_file()).collect()}
    ids = library.encode("two words", add_special_tokens=False).ids
    assert digests[1].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
    assert digests[1].decoded_sha256 == hashlib.sha256(b"two words").hexdigest() and digests[2].n_tokens == 0
    assert round_trips(docs.limit(0), tokenizer_file()).collect() == []
