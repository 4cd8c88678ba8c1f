"""Boilerplate lines against a count by hand; the pages are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest

from engagekit.llm.line_dedup import drop_boilerplate

SCHEMA = "doc_id long, text string, source string, keys string, _keys int"


def by_hand(rows, max_ratio, min_pages):
    pages = defaultdict(set)
    for _, text, site, *_ in rows:
        pages[site].add(text)
    on = defaultdict(set)
    for site, texts in pages.items():
        for text in texts:
            for line in (text or "").split("\n"):
                on[site, line.strip(" ")].add(text)
    bad = {k for k, v in on.items() if k[1] and len(v) >= min_pages and len(v) > max_ratio * len(pages[k[0]])}
    return [(i, text and "\n".join(x for x in text.split("\n") if (site, x.strip(" ")) not in bad))
            for i, text, site, *_ in rows]


def test_lines_on_many_pages_of_a_site_go(spark):
    rows = [(i, f"menu \nown {i}\n\n menu\nshared {i % 4}", "a", "k", i) for i in range(12)]
    rows += [(20, "menu\nother site", "b", None, None), (21, None, "a", None, None), (22, "", "a", None, None)]
    rows += [(30 + i, "menu\nno site", None, None, None) for i in range(9)]  # copies of one page
    rows += [rows[0], rows[0]]
    found = drop_boilerplate(spark.createDataFrame(rows, SCHEMA), max_ratio=0.3, min_pages=3)
    assert found.columns == ["doc_id", "text", "source", "keys", "_keys"]
    got = [(r.doc_id, r.text) for r in found.collect()]
    assert sorted(got, key=str) == sorted(by_hand(rows, 0.3, 3), key=str)
    assert (0, "own 0\n\nshared 0") in got and (30, "menu\nno site") in got


def test_edited_copies_keep_their_text_and_lose_the_menu(spark):
    def page(name, edited=None):
        lines = [f"{name} line {n}, with some words. And {name} more {n}" for n in range(12)]
        if edited is not None:
            lines[edited % 12] += f" edit {edited}"
        return "\n".join(["menu of the site", *lines])

    rows = [(i, page("news", i), "a", "k", i) for i in range(40)] + [(100 + i, page(f"own{i}"), "a", "k", i) for i in range(20)]
    found = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: text.removeprefix("menu of the site\n") for i, text, *_ in rows}


@pytest.mark.parametrize("template,own", [(4, 12), (12, 6), (20, 4), (30, 4)])
def test_template_goes_however_much_of_the_page_it_is(spark, template, own):
    menu = [f"entry {n} of the menu, which every page of this site shows" for n in range(template)]
    rows = [(i, "\n".join(menu + [f"story {i} tells in part {n} what happened to {i * 7919 % 1000} people" for n in range(own)]), "a", "k", i)
            for i in range(200)]
    found = drop_boilerplate(spark.createDataFrame(rows, SCHEMA), dropped="n").collect()
    assert {r.n for r in found} == {template}
    assert all(r.text.count("\n") == own - 1 and f"story {r.doc_id} " in r.text for r in found)


def test_empty_table(spark):
    assert drop_boilerplate(spark.createDataFrame([], SCHEMA), dropped="n").collect() == []
