"""Main text of web pages, with site style trees to find a site's repeated parts.

A page is read as a tree of elements, each known by its presentation: tag, class and id,
below those of its parents.  Merging the trees of all pages of a host gives the site
style tree.  A node is important if its presentation or its content differs between the
pages, measured by entropy; a node that looks and reads the same everywhere is part of
the template, and its branch is removed from each page.

Elements that say what they are need no statistics: menus, page headers and footers,
sidebars, forms, adverts, notices, scripts and comments are removed by name.  Where a page
marks its article, only that is read, without the parts of it that belong to the template.
An article that would lose all its text is kept whole: a site may publish one text twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import stored, text_or_empty

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template svg".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are part of a line.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var".split())
#: Elements that hold no main text.
ASIDE = frozenset("head nav footer aside button select menu dialog object audio video canvas".split())
MAIN = frozenset(("article", "main"))
#: Elements that hold the text, whatever their class or id says about their layout.
HOLDERS = MAIN | {"html", "body"}


def part_names(names: str) -> re.Pattern[str]:
    """Finds a whole class, id or role that is one of the names, or a usual compound of them.

    ``site-footer``, ``cookie-consent-banner`` and ``ad_box`` name such parts;
    ``has-sidebar`` and ``category-social`` speak of something else.
    """
    one = f"(?:{'|'.join(names.split())})"
    return re.compile(rf"""(?<!\S)(?:(?:site|page|main|top|bottom|post|entry|article|user|reader|google)[_-]+)?{one}(?:[_-]+
        (?:{one}|[0-9x]+|bar|box|buttons?|links?|icons?|list|area|section|container|wrapper|wrap|widget|block|slot|unit|form
        |body|text|content|thread|top|bottom|left|right|middle))*(?!\S)""", re.X)


#: Parts that are not main text.
ASIDE_NAMES = part_names("ad ads advert advertisement advertising sponsored promo banner navigation nav navbar menu "
                         "breadcrumb breadcrumbs sidebar cookie cookies consent notice popup modal newsletter subscribe "
                         "comment comments disqus share social related pagination footer complementary contentinfo search")
#: What readers wrote, even where each comment is an article.
COMMENT_NAMES = part_names("comment comments disqus")
#: The same, outside the article only: an article's header holds its title.
HEADER_NAMES = part_names("header masthead")
#: Elements that end an open one of the same kind.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
            "option": ("option",)}
SCOPES = frozenset(("ul", "ol", "dl", "table", "article", "main", "section", "div", "body", "td", "th", "blockquote"))

KEPT, MARKED, REMOVED, FORM = range(4)
#: The pages of one site are dealt out over so many parts.
SITE_PARTS = 64


class PageReader:
    """Reads one page into blocks (node, text, kind), in page order.

    node identifies the presentation of the block's element and its parents; kind is
    MARKED inside the article, REMOVED in parts that are not main text, FORM in a form
    outside the article, else KEPT.
    """

    def __init__(self, html: str):
        self.blocks: list[tuple[int, str, int]] = []
        self.open: list[tuple[str, int, int]] = [("", 0, KEPT)]
        self.parts: list[str] = []
        at = 0
        while found := MARKUP.search(html, at):
            self.parts.append(html[at:found.start()])
            at = found.end()
            closing, name, names = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
            if name:
                name = name.lower()
                if closing:
                    self._close(name, (name,))
                elif name in RAW:
                    end = re.compile(f"</{re.escape(name)}[^>]*(?:>|\\Z)", re.I).search(html, at)
                    at = end.end() if end else len(html)
                else:
                    self._start(name, names)
        self.parts.append(html[at:])
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        self.parts = []
        if text:
            _, node, kind = next(e for e in reversed(self.open) if e[0] not in INLINE)
            self.blocks.append((node, text, kind))

    def _close(self, name: str, ends: tuple[str, ...], scopes: frozenset[str] = frozenset()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in ends:
                if any(e[0] not in INLINE for e in self.open[i:]):
                    self._end_block()
                del self.open[i:]
                return
            if self.open[i][0] in scopes:
                return

    def _start(self, name: str, attributes: str) -> None:
        if name in VOID:
            self.parts.append(" ")
            if name == "hr":
                self._end_block()
            return
        if name not in INLINE:
            self._end_block()
            self._close(name, ("p", *SIBLINGS.get(name, ())), SCOPES)
            if name == "body":
                self._close(name, ("head",))
        _, parent, kind = self.open[-1]
        named = sorted((k.lower(), (a or b or c).lower()) for k, a, b, c in NAMES.findall(attributes))
        if name not in INLINE and kind != REMOVED:
            marked = name in MAIN or ("role", "main") in named
            names = "" if name in HOLDERS - {"article"} or marked and name != "article" else " ".join(v for _, v in named)
            # Only an article inside another one can be an advert; its own classes may speak of sharing or search.
            aside = COMMENT_NAMES if marked and kind != MARKED else ASIDE_NAMES
            if name in ASIDE or aside.search(names) or kind != MARKED and not marked and (name == "header" or HEADER_NAMES.search(names)):
                kind = REMOVED
            elif marked:
                kind = MARKED
            elif name == "form":
                kind = REMOVED if kind == MARKED else FORM
        self.open.append((name, xxhash.xxh64_intdigest(f"{name} {named}", parent) >> 1, kind))


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """Blocks of the article, one a line; ``template`` holds nodes to leave out."""
    blocks = PageReader(html).blocks
    if article := [(node, text) for node, text, kind in blocks if kind == MARKED]:
        return "\n".join([text for node, text in article if node not in template] or [text for _, text in article])
    # Some sites wrap the whole page in one form.
    wanted = KEPT if any(kind == KEPT for *_, kind in blocks) else FORM
    return "\n".join(text for node, text, kind in blocks if kind == wanted and node not in template)


def template_nodes(pages: DataFrame, least: float, least_pages: int) -> DataFrame:
    """Nodes (site, nodes) of each site style tree whose importance is below ``least``.

    With m pages that have the node: presentation importance is the entropy, to base m,
    of the number of blocks it has on a page; content importance is one less the mean
    entropy of its texts over the pages that hold them.  The node's importance is the
    larger of the two.  Nodes on fewer than ``least_pages`` pages are not judged.

    Copies of a page count as one page: an article that a site serves under many
    addresses repeats as a whole, which does not make it part of the template.
    """
    block = pa.struct([("node", pa.int64()), ("blocks", pa.int64()), ("text", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites, copies, found = [], [], []
            for site, html in zip(*(c.to_pylist() for c in batch.columns)):
                own: dict[int, list[int]] = {}
                for node, text, kind in PageReader(html).blocks:
                    if kind != REMOVED:
                        own.setdefault(node, []).append(xxhash.xxh64_intdigest(text) >> 1)
                if own:
                    sites.append(site)
                    copies.append(xxhash.xxh64_intdigest(html) >> 1)
                    found.append([{"node": node, "blocks": len(texts), "text": text}
                                  for node, texts in own.items() for text in sorted(set(texts))])
            yield pa.record_batch([pa.array(sites, pa.string()), pa.array(copies, pa.int64()), pa.array(found, pa.list_(block))],
                                  names=["site", "page", "found"])

    distinct = pages.select("site", "html").mapInArrow(
        read, "site string, page long, found array<struct<node: long, blocks: long, text: long>>").distinct()
    # A page gives each of its texts once; shares of a page keep one page's weight at one.
    texts = (distinct.select("site", F.inline("found")).groupBy("site", "node", "blocks", "text").agg(F.count("*").alias("n"))
             .withColumn("pages", F.col("n") / F.col("blocks")))
    styles = texts.groupBy("site", "node", "blocks").agg(F.sum("pages").alias("pages"))
    m = F.greatest(F.sum("pages"), F.lit(1.0001))
    styles = styles.groupBy("site", "node").agg(
        m.alias("m"), (F.log(m) - F.sum(F.col("pages") * F.log("pages")) / m).alias("styles"))
    contents = (texts.groupBy("site", "node", "text").agg(F.sum("n").alias("n")).groupBy("site", "node")
                .agg((F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("spread")))
    importance = F.greatest(F.col("styles") / F.log("m"), 1 - F.col("spread") / F.log("m"))
    return (styles.join(contents, ["site", "node"]).where((F.col("m") >= least_pages) & (importance < least))
            .groupBy("site").agg(F.collect_set("node").alias("nodes")))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      least: float = 0.1, least_pages: int = 10) -> DataFrame:
    """One row per page: id, url, text.

    The whole page is read.  Character references are decoded, white space inside a
    block becomes one space, and blocks are joined by line feeds.  A page that is NULL,
    empty or has no main text gives the empty text; pages without a url form one site;
    repeated rows are answered one by one; other columns are ignored.
    """
    site = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), site.alias("site"),
                        text_or_empty(html_col).alias("html"))

    @F.arrow_udf("string")
    def text(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html, nodes in columns:
            yield pa.array([main_text(h, frozenset(n or ())) for h, n in zip(html.to_pylist(), nodes.to_pylist())], pa.string())

    # Dealing a site's pages out over several copies of its template keeps large sites in many tasks.
    copies = F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))).alias("part")
    template = stored(template_nodes(rows, least, least_pages), "site-templates").select("site", "nodes", copies)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "html"), F.lit(SITE_PARTS)).cast("int"))
    return (rows.join(template, ["site", "part"], "left")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), text("html", "nodes").alias("text")))
