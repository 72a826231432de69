"""Main text of web pages by two passes over their blocks.

The first pass labels a block by its link density, length and share of stop words. The second
gives blocks too short to tell the label of the nearest decided neighbour. Elements that hold
something else (nav, footer, a class "comments") decide before the figures do. An article element
is one more sign: undecided blocks follow the rest of their article, and where articles hold most of
a page's prose, other blocks must be longer. Elements end where HTML ends them, with or without a tag.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.llm.frames import mapped, table

SHORT_CHARS = 70
LONG_CHARS = 200
MOST_LINKS = 0.33
LEAST_STOPWORDS = 0.1

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch and Turkish.
STOPWORDS = frozenset("""
the of and to a in is that it for was on with as be by this at are from or not have
der die und den zu von das sich mit des auf für ist im nicht ein dem eine als auch
de la le et les en un du une que est pour qui au par sur dans pas avec
el y los se del por las con no para es su lo al como más
di che il per non una sono da si della
o do e em os não uma dos
het een van dat niet op zijn te
ve bir bu için da ile çok
""".split())

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|select|svg|iframe|button)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)(?:>|\Z|(?=<))|<[!?][^>]*>?""", re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = frozenset("nav footer aside menu dialog".split())
MAIN = frozenset(("article", "main"))
TABLE = frozenset("table caption tbody thead tfoot tr td th".split())
CELL = frozenset("table caption td th".split())

#: What a start tag ends if it is open, and the elements beyond which it ends nothing.
ENDS = dict.fromkeys("""address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
header hr main menu nav ol p pre section table ul""".split(), (frozenset(["p"]), CELL)) | {
    "li": (frozenset(["li"]), CELL | {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), CELL | {"dl"})),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), frozenset(["table", "tr"]))),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset(["tbody", "thead", "tfoot", "caption"]), frozenset(["table"]))),
}
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Names of what isn't main text, and words that may stand beside them. A name with any other word says
#: something about its element instead: "has-sidebar", "comments-open", "ad-free".
HINT = re.compile(
    r"ads?|advert\w*|banners?|breadcrumbs?|comments?|consent|cookies?|disqus|menu|modal|nav\w*|newsletter|notices?|pagination|popup"
    r"|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widgets?")
BESIDE_HINT = frozenset("""area articles bar block body bottom box buttons container content footer form header inner left links list main
news page popular posts right section site slot text thread top unit user wrap wrapper""".split())
LINK_ROW = 3
HINTED, ELEMENT = 1, 2


def hinted(attributes: str) -> bool:
    """Whether a class, id or role says that the element isn't main text."""
    for name in " ".join("".join(m) for m in ATTRIBUTE.findall(attributes)).lower().split():
        words = re.split(r"[-_]+", name)
        hints = [bool(HINT.fullmatch(w)) for w in words]
        if any(hints) and all(h or w in BESIDE_HINT or w.isdigit() for h, w in zip(hints, words, strict=True)):
            return True
    return False


class Block(NamedTuple):
    """A text, how many of its characters are in links, and where it is.

    That is its article's number (0: none), whether it is in a form, and whether in something else, by an element's name or kind.
    """

    text: str
    linked: int
    article: int = 0
    form: bool = False
    outside: int = 0


def blocks(page: str) -> list[Block]:
    """The page's texts between the tags of elements that aren't inline, in order."""
    found: list[Block] = []
    text, linked, in_link = [], 0, False
    nowhere = (0, False, 0)
    elements, opened, articles = [("", nowhere)], Counter(), 0  # open elements with article, form and outside
    at = 0

    def close() -> None:
        nonlocal text, linked
        if said := " ".join(html.unescape("".join(text)).split()):
            found.append(Block(said, linked, *elements[-1][1]))
        text, linked = [], 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        linked += len(piece.strip()) * in_link

    def end(names: frozenset[str], bounds: frozenset[str], inline: bool = False) -> None:
        """End the innermost open element of these names and all in it, unless one of ``bounds`` is nearer."""
        if not any(opened[n] for n in names):
            return
        for k in range(len(elements) - 1, 0, -1):
            name = elements[k][0]
            if name in names:
                if not inline or elements[k - 1][1] != elements[-1][1]:
                    close()
                opened.subtract(e[0] for e in elements[k:])
                del elements[k:]
                return
            if name in bounds or inline and name not in INLINE:
                return

    for m in TAG.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        if not (name := m[3]):
            continue
        name, ends = name.lower(), bool(m[2])
        if name == "a":
            in_link = not ends
        elif name == "br":
            text.append(" ")
        inline = name in INLINE
        if not inline:
            close()
        if ends:
            end(frozenset([name]), frozenset(["table"]) if name in TABLE else CELL, inline)
            continue
        if name in ENDS:
            end(*ENDS[name])
        if name in VOID:
            continue
        article, form, outside = place = elements[-1][1]
        if outside < ELEMENT:
            if name in OUTSIDE or name == "header" and not article:
                place = (article, form, ELEMENT)
            elif m[4] and name not in ("body", "html") and hinted(m[4]):
                place = (article, form, HINTED)
            elif name in MAIN and not article:
                articles += 1
                place = (articles, False, outside)
            elif name == "form":
                place = (article, True, outside)
            if inline and place[2] > outside:
                close()
        elements.append((name, place))
        opened[name] += 1
    if at < len(page):
        add(page[at:])
    close()
    return found


def stopword_share(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOPWORDS for w in words) / max(len(words), 1)


def mostly_links(found: list[Block]) -> list[bool]:
    """Blocks of links. A heading or a list item of an article may be a link; only several in a row aren't part of it."""
    linked = [b.linked > MOST_LINKS * len(b.text) for b in found]
    result = []
    for (link, article), run in groupby(zip(linked, (b.article for b in found), strict=True)):
        many = len(list(run))
        result += [link and (not article or many >= LINK_ROW)] * many
    return result


def first_labels(found: list[Block]) -> list[bool | None]:
    """True: main text, False: boilerplate, None: can't be told from the block alone.

    A form is boilerplate unless it holds most of the page's text. Where no long block has stop words, the
    language isn't known, and length alone tells.
    """
    inner = [b for b in found if not b.outside]
    page_form = 2 * sum(len(b.text) for b in inner if b.form) > sum(len(b.text) for b in inner)
    out = [bool(b.outside) or b.form and not page_form or link for b, link in zip(found, mostly_links(found), strict=True)]
    shares = [0.0 if o or len(b.text) < SHORT_CHARS else stopword_share(b.text) for b, o in zip(found, out, strict=True)]
    least = LEAST_STOPWORDS if max(shares, default=0) >= LEAST_STOPWORDS else 0
    prose = [not o and len(b.text) >= SHORT_CHARS and s >= least for b, o, s in zip(found, out, shares, strict=True)]
    marked, other = (sum(len(b.text) for b, p in zip(found, prose, strict=True) if p and bool(b.article) == side) for side in (True, False))
    labels: list[bool | None] = []
    for b, o, p in zip(found, out, prose, strict=True):
        if o:
            labels.append(False)
        elif p:
            labels.append(True if b.article or marked <= other or len(b.text) >= LONG_CHARS else None)
        else:
            labels.append(None if b.article or len(b.text) < SHORT_CHARS else False)
    return labels


def main_text(page: str) -> str:
    """The page's main blocks in order, joined by one space. Names count for nothing where they would leave no text."""
    found = blocks(page)
    return chosen(found) or chosen([b._replace(outside=b.outside * (b.outside == ELEMENT)) for b in found])


def chosen(found: list[Block]) -> str:
    labels = first_labels(found)
    good = {b.article for b, label in zip(found, labels, strict=True) if label}
    # Other blocks follow their neighbours outside the articles. A menu or an ad says nothing about what is beside it.
    decided = [k for k, b in enumerate(found) if not b.article and not b.outside and labels[k] is not None]
    kept, before = [], 0
    for k, b in enumerate(found):
        while before < len(decided) and decided[before] < k:
            before += 1
        label = labels[k]
        if label is None and b.article:
            label = b.article in good or not good
        elif label is None:
            near = decided[max(before - 1, 0) : before + 1]
            label = bool(near) and labels[min(near, key=lambda j: (abs(j - k), not labels[j]))]
        if label:
            kept.append(b.text)
    return " ".join(kept)


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html), in one pass without a shuffle.

    NULL and empty pages, and pages without main text, give an empty text. Pages are never cut; repeated rows
    stay repeated and other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(h.as_py() or "") for h in batch["html"]]
        return pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                               ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return mapped(rows, work, "page_id long, url string, text string, n_chars long")


def page_report(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extracted(table(spark, root, "pages"))
