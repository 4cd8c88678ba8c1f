"""Main text of web pages, with each site's templates removed.

Every block element's subtree is hashed, and Spark counts on how many different
pages of a host each hash occurs. Subtrees that recur across a host are its
template and are deleted, as are elements whose tag, class or id says that they
are no article text: menus, adverts, notices, forms, reader comments. A name alone
never takes an ``article`` or ``main`` element away, nor one from around it.

Paragraphs, headings, quotes and lists inside an ``article`` or ``main`` element
are never taken for template, since a site may publish the same passage often.
Where a page has such an element, only its text is kept; else all text that is left.

Defined results: NULL and empty pages give an empty text; markup that is cut off
or not closed is read as far as it goes; copies of a page count as one page; a
page without a host belongs to the host ''; repeated rows are extracted alike.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.tables import free_name, read, sized_for_join

#: Elements whose content is never article text.
DROPPED = set("head title nav footer aside form button select textarea dialog menu iframe object canvas svg math audio "
              "video template noscript".split())
#: Words in a class or id that mark such content in other elements.
MARKED = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
             "cookies disqus footer header menu modal nav navbar navigation newsletter notice notices pagination popup "
             "promo promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Those of them that mark what readers wrote, which may be articles of its own.
READERS = set("comment comments disqus".split())
#: Elements that run along inside a block of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr br img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table thead tbody tfoot tr td th figure figcaption "
            "article main".split())
#: Elements that end an open one of the same group, up to the element that holds them.
ENDED_BY_NEXT = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
                 "th": ("td", "th"), "option": ("option",)}
HOLDERS = set("ul ol dl table body".split())

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.S | re.I)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


#: How surely an element is no article text: kept, dropped unless it holds an article, dropped.
KEPT, NAMED, DROPPED_WHOLE = 0, 1, 2


def _by_name(tag: str, attributes: str, in_article: bool) -> int:
    """What an element's class, id and role say about it."""
    words = {word for names in _NAMES.findall(attributes) for word in re.split(r"[\s_-]+", "".join(names).lower())}
    if in_article or re.fullmatch("h[1-6]", tag):
        words.discard("header")  # an article's own heading
    return DROPPED_WHOLE if words & READERS else NAMED if words & MARKED else KEPT


class Page:
    """Text blocks of one page, and the block elements with the blocks they hold."""

    def __init__(self, markup: str):
        self.blocks: list[tuple[str, bool]] = []  # text, and whether it lies in the article
        self.subtrees: list[tuple[int, int, int, bool]] = []  # hash, first and last block, whether it may be template
        self.words: list[str] = []
        # Open elements: tag, whether content is dropped, lies in the article, first block, what its hash is made of.
        self.open: list[tuple[str, int, bool, int, list[str]]] = [("", KEPT, False, 0, [])]
        self.muted: list[str] = []  # an open inline element that is dropped, and those of its kind inside it
        at = 0
        for tag in _TAG.finditer(markup):
            if tag.start() > at and not self.muted:
                self.words.append(markup[at:tag.start()])
            at = tag.end()
            if tag[3]:
                self._close(tag[3].lower()) if tag[2] else self._start(tag[3].lower(), tag[4])
        if not self.muted:
            self.words.append(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", markup[at:]))
        while self.open:
            self._end()

    def _flush(self) -> None:
        """End the current block of text."""
        self.muted.clear()
        if self.words:
            text = " ".join(html.unescape("".join(self.words)).split())
            self.words.clear()
            _, dropped, article, _, parts = self.open[-1]
            if text:
                parts.append(text)
                if not dropped:
                    self.blocks.append((text, article))

    def _end(self) -> None:
        self._flush()
        tag, dropped, article, first, parts = self.open.pop()
        key = xxhash.xxh64_intdigest("\0".join([tag, *parts])) - (1 << 63)
        if self.open:
            self.open[-1][4].append(str(key))
        if tag and not dropped and len(self.blocks) > first:
            self.subtrees.append((key, first, len(self.blocks), not (article and tag in PROSE)))

    def _close(self, tag: str) -> None:
        if tag in INLINE:
            if tag in self.muted:
                self.muted.pop()
            return
        if any(o[0] == tag for o in self.open):
            while self.open[-1][0] != tag:
                self._end()
            self._end()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            if tag == "br":
                self.words.append(" ")
            elif tag not in VOID and (tag in self.muted if self.muted else "=" in attributes and _by_name(
                    tag, attributes, self.open[-1][2])):
                self.muted.append(tag)
            return
        self._flush()
        if self.open[-1][0] == "p":
            self._end()
        for depth in range(len(self.open) - 1, 0, -1) if tag in ENDED_BY_NEXT else ():
            if self.open[depth][0] in ENDED_BY_NEXT[tag]:
                while len(self.open) > depth:
                    self._end()
            elif self.open[depth][0] in HOLDERS:
                break
        if tag in VOID:
            return
        _, dropped, article, _, _ = self.open[-1]
        is_article = tag in ("article", "main")
        if is_article and not article:
            dropped = KEPT if dropped == NAMED else dropped
        elif tag not in ("html", "body") and "=" in attributes:
            dropped = max(dropped, _by_name(tag, attributes, article))
        # A heading group inside the article belongs to it, a page header doesn't.
        if tag in DROPPED:
            dropped = DROPPED_WHOLE
        elif tag == "header" and not article:
            dropped = max(dropped, NAMED)
        self.open.append((tag, dropped, article or is_article, len(self.blocks), []))

    def text(self, template: set[int]) -> str:
        """The blocks that are left without the ``template`` subtrees."""
        kept = [True] * len(self.blocks)
        for key, first, last, may_be_template in self.subtrees:
            if may_be_template and key in template:
                kept[first:last] = [False] * (last - first)
        left = [block for block, keep in zip(self.blocks, kept, strict=True) if keep]
        return "\n\n".join(text for text, article in left if article or not any(a for _, a in left))


def host_of(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def site_templates(pages: DataFrame, url: str = "url", markup: str = "html", min_share: float = 0.1,
                   min_pages: int = 5) -> DataFrame:
    """(host, template): hashes of subtrees on ``min_share`` of a host's different pages and ``min_pages`` at least.

    A host has at most (mean subtrees per page / min_share) of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({s[0] for s in Page(m or "").subtrees if s[3]}) for m in batch["markup"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["host"], batch["page"], pa.array(found, pa.list_(pa.int64()))],
                                             ["host", "page", "subtrees"])

    rows = pages.select(host_of(url).alias("host"), F.xxhash64(markup).alias("page"), F.col(markup).alias("markup"))
    totals = rows.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    on = (rows.mapInArrow(run, "host string, page long, subtrees array<long>")
          .select("host", "page", F.explode("subtrees").alias("subtree"))
          .groupBy("host", "subtree").agg(F.count_distinct("page").alias("on")).filter(F.col("on") >= min_pages))
    return (on.join(totals, "host").filter(F.col("on") >= min_share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("subtree").alias("template")))


def main_text(pages: DataFrame, url: str = "url", markup: str = "html", text: str = "text", min_share: float = 0.1,
              min_pages: int = 5) -> DataFrame:
    """``pages`` with their main text in column ``text``."""
    host, template, text = (free_name(pages, n) for n in ("_host", "_template", text))
    templates = sized_for_join(site_templates(pages, url, markup, min_share, min_pages)
                               .withColumnsRenamed({"host": host, "template": template}))
    joined, names = pages.join(templates, host_of(url) == F.col(host), "left").drop(host), pages.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(m or "").text(set(t or ())) for m, t in zip(
                batch[markup].to_pylist(), batch[template].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(texts, pa.string())],
                                             [*names, text])

    columns = ", ".join(f"`{name}` {kind}" for name, kind in pages.dtypes)
    return joined.mapInArrow(run, f"{columns}, `{text}` string")


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read(spark, tables_dir, "pages")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
