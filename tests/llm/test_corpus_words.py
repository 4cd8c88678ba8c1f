"""Word hashes against plain splitting; all texts are made up for the tests."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from engagekit.llm.words import text_slices, word_hashes

TEXTS = st.lists(st.none() | st.text(alphabet=" \t\n\x0b\r\x85\xa0aAbBéÉ中.", max_size=30), max_size=12)


@given(TEXTS)
def test_hashes_tell_words_apart_as_splitting_does(texts):
    hashes, first = word_hashes(pa.array(texts, pa.string()))
    words = [(t or "").encode().lower().split() for t in texts]
    assert [b - a for a, b in zip(first[:-1], first[1:])] == [len(w) for w in words]
    flat = [w for own in words for w in own]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_long_words_differ_in_their_last_byte():
    hashes, _ = word_hashes(pa.array(["x" * 5000 + "a", "x" * 5000 + "b", "X" * 5000 + "A"]))
    assert hashes[0] == hashes[2] != hashes[1]


def test_slices_keep_all_rows():
    batch = pa.RecordBatch.from_pydict({"t": ["ab" * 10, None, "", "c" * 100, "d"]})
    assert [r for s in text_slices(batch, "t", 25) for r in s["t"].to_pylist()] == batch["t"].to_pylist()
