"""Main text of web pages by a site style tree.

The element trees of all pages of a host are merged: elements with the same
labels from the root down are one node. Each node sees how its elements are
laid out (the labels of their children) and what text they hold. Both are
measured by their entropy over the host's pages: navigation, notices and other
furniture repeat, articles don't. Branches whose importance is low are cut from
every page; a host with few pages hardly moves a node from its prior importance.

Menus, forms, adverts or comments can differ on every page and still are no
content, so elements that say they are such go whatever they hold. The last word
of a name says what a thing is: a cookie notice is a notice, but a share price is
a price. Where only another word of the name hints at furniture, importance
decides. What carries no such hint stays within an article, its fixed headings
included. Copies of a page count once.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.batches import slices, stored

ATTRIBUTES = r"""(?:[^>"']++|"[^"]*"|'[^']*')*+"""
#: Embedded elements end at their own end, one level of the same kind inside included. One that is never closed ends with the block around it.
EMBEDDED = rf"""<(?:svg|math)\b(?:[^>"'/]++|"[^"]*"|'[^']*'|/(?!>))*+/>|<(svg|math|object|select|button)\b{ATTRIBUTES}>(?:
    (?:[^<]++|<(?!/?\2\b)|<\2\b(?:[^<]++|<(?!/?\2\b))*+</\2\s*>)*+</\2\s*>
    |.*?(?=</(?:address|article|aside|blockquote|body|d[dlt]|div|fieldset|figure|footer|form|h[1-6]|header|html|li|main|nav|ol|p|pre|section|table|t[dhr]|ul)\b|\Z))""".replace("\n    ", "")
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|{EMBEDDED}|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*?)>|<[!?][^>]*>|[^<]+|<""", re.S | re.I)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: An open element of the first kind ends where one of the second kind starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table"}
FURNITURE_TAGS = set("nav footer aside form dialog menu head".split())
FURNITURE_ROLES = set("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar toolbar".split())
#: Words in the names of elements that hold no article text.
FURNITURE_WORDS = set("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification pagination
    pager popup promo promoted promotion recommended related replies respond responses search share sharing sidebar signup skip social
    sponsor sponsored subscribe subscription toolbar widget widgets""".split())
#: Last words of names that only say how a thing is arranged; the word before them tells what it is.
ARRANGEMENT_WORDS = set("""area articles bar block body bottom box btn button buttons col column container content icons inner item items left link links list
    outer panel posts right row section slot stories text title top unit wrap wrapper""".split())
#: Names that start so tell what is elsewhere on the page.
STATE_WORDS = {"has", "no", "with", "without"}
CONTENT_TAGS = {"article", "main"}
#: As many equally frequent texts or layouts give a node full importance, so that a fixed set of headings counts alike on hosts of any size.
VARIED = 100


def names_furniture(names: str) -> bool | None:
    """Whether one of an element's names calls it furniture; None if a name only hints at it.

    The header of an article is no furniture, so ``header`` is no more than a hint.
    """
    hint = False
    for name in names.split():
        words = [w.lower() for w in NAMES.findall(name)]
        if FURNITURE_WORDS.isdisjoint(words) or words[0] in STATE_WORDS:
            continue
        while words[-1] in ARRANGEMENT_WORDS:
            words.pop()
        if words[-1] in FURNITURE_WORDS and words[-1] != "header":
            return True
        hint = True
    return None if hint else False


class Page:
    """The elements of a page in order of their start, and its pieces of text."""

    def __init__(self, source: str):
        #: Of each element: path (hashed labels from the root), label, tag, parent, first text, end of text, furniture, holds an article, stays whatever its importance.
        self.elements: list[list] = []
        #: Texts; None where a block starts or ends.
        self.texts: list[str | None] = []
        stack: list[int] = []
        elements, texts = self.elements, self.texts

        def close(depth: int) -> None:
            while len(stack) > depth:
                own = elements[stack.pop()]
                own[5] = len(texts)
                if own[2] not in INLINE:
                    texts.append(None)
                if stack and (own[7] or own[2] in CONTENT_TAGS and not own[6]):
                    elements[stack[-1]][7] = True

        for m in TOKEN.finditer(source):
            tag = m[4]
            if tag is None:
                text = m[0]
                if text[0] != "<" or text == "<":
                    texts.append(text)
                continue
            tag = tag.lower()
            if m[3]:
                for depth in range(len(stack) - 1, -1, -1):
                    open_tag = elements[stack[depth]][2]
                    if open_tag == tag:
                        close(depth)
                        break
                    if tag in INLINE and open_tag not in INLINE:
                        break
                continue
            if tag in EMPTY:
                texts.append(" " if tag in ("br", "wbr") else None if tag == "hr" else "")
                continue
            if tag not in INLINE:
                for depth in range(len(stack) - 1, -1, -1):
                    open_tag = elements[stack[depth]][2]
                    if open_tag == "p" or tag in ENDS.get(open_tag, ()):
                        close(depth)
                        break
                    if open_tag in LISTS or open_tag not in INLINE and open_tag not in ENDS:
                        break
                texts.append(None)
            marks = {k.lower(): a or b or c for k, a, b, c in MARKS.findall(m[5])} if m[5] else {}
            words = {w.lower() for k in ("class", "id") for w in NAMES.findall(marks.get(k, ""))}
            label = " ".join([tag, *sorted(words)])
            parent = stack[-1] if stack else -1
            path = xxhash.xxh64_intdigest(label, elements[parent][0] if stack else 0) >> 1
            named = not words.isdisjoint(FURNITURE_WORDS) and names_furniture(f"{marks.get('class') or ''} {marks.get('id') or ''}")
            in_article = any(elements[i][2] in CONTENT_TAGS for i in stack)
            furniture = (tag in FURNITURE_TAGS or marks.get("role", "").lower() in FURNITURE_ROLES or bool(named) or bool(m[5] and HIDDEN.search(m[5]))
                         or not in_article and (tag == "header" or named is None and "header" in words))
            # A hint leaves the element and all in it to their importance.
            stays = tag in CONTENT_TAGS or in_article and named is not None and elements[parent][8]
            elements.append([path, label, tag, parent, len(texts), 0, furniture and tag not in ("html", "body"), False, stays])
            stack.append(len(elements) - 1)
        close(0)

    def signs(self) -> Iterator[tuple[int, str, int]]:
        """For each block element its node, and a hash of its layout and of its text."""
        children: list[list[str]] = [[] for _ in self.elements]
        for own in self.elements:
            if own[3] >= 0 and own[2] not in INLINE and children[own[3]][-1:] != [own[1]]:
                children[own[3]].append(own[1])
        for own, below in zip(self.elements, children):
            if own[2] not in INLINE and own[2] not in ("html", "body", "head"):
                text = "".join(t for t in self.texts[own[4]:own[5]] if t).strip()
                if below:
                    yield own[0], "layout", xxhash.xxh64_intdigest("/".join(below)) >> 1
                if text:
                    yield own[0], "content", xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1

    def main_text(self, unimportant: set[int]) -> str:
        """The text outside furniture and unimportant nodes, a line for each block."""
        texts = list(self.texts)
        for own in self.elements:
            if not own[7] and (own[6] or own[0] in unimportant and not own[8]):
                texts[own[4]:own[5]] = [None] * (own[5] - own[4])
        blocks, block = [], []
        for text in [*texts, None]:
            if text is not None:
                block.append(text)
            elif block:
                blocks.append(" ".join(html.unescape("".join(block)).split()))
                block = []
        return "\n".join(b for b in blocks if b)


def host_of(url: F.Column) -> F.Column:
    """Host name of an address in lower case, without user, port and a leading ``www.``; empty without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1)), F.lit(""))


def node_importance(pages: DataFrame, prior: float = 10.0) -> DataFrame:
    """``host``, ``node``, ``importance`` (0 to 1) of the merged trees; ``pages`` has ``host`` and ``html``.

    Importance is the entropy of a node's layouts or of its texts, whichever is larger, as a share of the most that its elements
    could have. ``prior`` elements of importance 1 are added. Equal pages of a host share the weight of one.
    """
    pages = pages.select("host", "html", F.xxhash64("html").alias("page"))
    copies = stored(pages.groupBy("host", "page").agg(F.count("*").alias("copies")).where("copies > 1"))
    pages = pages.join(copies, ["host", "page"], "left").select("host", "html", F.coalesce("copies", F.lit(1)).alias("copies"))

    def signs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, "html", 4_000_000):
            seen = Counter()
            for host, source, copies in zip(part["host"], part["html"], part["copies"]):
                for sign in Page(source).signs():
                    seen[host, *sign] += 1 / copies
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["host", "node", "kind", "value", "n"])

    values = pages.mapInPandas(signs, "host string, node long, kind string, value long, n double")
    values = values.groupBy("host", "node", "kind", "value").agg(F.round(F.sum("n")).cast("long").alias("n"))
    kinds = values.groupBy("host", "node", "kind").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.log("n")).alias("logs"))
    share = F.when(F.col("all") > 1, (F.log("all") - F.col("logs") / F.col("all")) / F.log(F.least("all", F.lit(VARIED)))).otherwise(1.0)
    nodes = kinds.withColumn("share", share).groupBy("host", "node").agg(F.least(F.max("share"), F.lit(1.0)).alias("share"), F.max("all").alias("all"))
    return nodes.select("host", "node", ((F.col("share") * F.col("all") + prior) / (F.col("all") + prior)).alias("importance"))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html", least_importance: float = 0.2) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    White space within a block is one space, blocks are lines. A null or empty page has an empty text. Pages
    without a host form one site. Repeated pages stay.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(source).alias("html"), host_of(F.col(url)).alias("host"))
    low = node_importance(rows).where(F.col("importance") < least_importance).groupBy("host").agg(F.collect_set("node").alias("low"))
    low = stored(low)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, "html"):
            texts = [Page(x).main_text(set(low) if low is not None else set()) for x, low in zip(part["html"], part["low"])]
            yield part[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    kind = pages.schema[page_id].dataType.simpleString()
    return rows.join(low, "host", "left").drop("host").mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars long")
