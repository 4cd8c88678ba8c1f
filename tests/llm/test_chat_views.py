"""Perspectives of a made-up group chat, rendered by hand."""

from __future__ import annotations

from engagekit.llm.chat_views import perspectives

SCHEMA = "conv_id long, turn long, role string, text string, perspective string"


def rendered(messages, me):
    out, trained = "", []
    for who, text in messages:
        role = "system" if who == "system" else "assistant" if who == me else f"user name={who}"
        out += f"<|im_start|>{role}\n"
        if who == me:
            trained.append((len(out), len(out) + len(text) + len("<|im_end|>")))
        out += f"{text}<|im_end|>\n"
    return out, trained


def test_every_participant_gets_a_view(spark):
    rows = [(1, 2, "ann", "two", ""), (1, 0, "system", "be kind", ""), (1, 1, "bob", "one é", ""),
            (1, 1, "bob", "one é", ""), (1, 3, None, None, None), (1, None, "bob", "late", None),
            (2, 0, "system", "alone", None), (None, 0, "eve", "hi", None)]
    found = {(r.conversation, r.perspective): r for r in perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "eve")}
    messages = [("system", "be kind"), ("bob", "one é"), ("ann", "two"), ("unknown", ""), ("bob", "late")]
    for me in ("ann", "bob", "unknown"):
        row, (text, trained) = found[1, me], rendered(messages, me)
        assert row.rendered == text
        at, spans = 0, []
        for span in row.spans:
            if span.train:
                spans.append((at, at + span.length))
            at += span.length
        assert spans == trained and at == len(text)


def test_long_dialogues_stay_whole(spark):
    rows = [(1, -1, "system", "rules", None)] + [(1, t, "ab"[t % 2], f"{t} " + "long " * (t % 90), None) for t in range(5000)]
    found = perspectives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.perspective, r.n_messages) for r in found} == {("a", 5001), ("b", 5001)} and len(found) == 2
    assert {r.perspective: r.rendered for r in found} == {me: rendered([r[2:4] for r in rows], me)[0] for me in "ab"}


def test_empty_table(spark):
    assert perspectives(spark.createDataFrame([], SCHEMA)).collect() == []
