"""Main text of web pages, by classifying their blocks in two passes."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelstats.session import ship_package

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he his i in is it not of on or that the they this to
was were which with you
au aux avec ce dans de des du elle en est et il la le les leur ne pas pour que qui se son sur un une
als auch auf das dem den der die ein eine einen er es für im ist mit nicht sich sie und von werden
wie zu zum zur
al como con del el lo los las más no para pero por su sus una y
""".split())

# Elements whose content is never text of the page.
_SILENT = ("script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math",
           "select", "object", "audio", "video", "canvas")
_BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search
section summary table tbody td tfoot th thead tr ul
""".split())
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Elements around the article, and words in class, id or role that mark the same.
_AROUND = frozenset("aside button dialog fieldset footer form menu nav search".split())
_AROUND_WORDS = frozenset("""
ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer form login menu modal nav navbar
navigation newsletter notice notices pagination popup promo promoted promotion related replies reply
search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())

# Words that only say which part of a page or list an element is, and nothing about its content.
_PLACE_WORDS = frozenset("""
area bar block body bottom box container content inner item items left link links list main outer
page panel post posts right section site slot top user wrap wrapper
""".split())

# A tag, comment or quoted value that never ends runs to the end of the page.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
    r"""((?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>=]+|=)*+)(?:>|\Z)""", re.S)
_MARKS = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""",
                    re.I)
_BESIDE = frozenset([*_BLOCKS, "span", "ins"])  # elements that a class can mark as no text
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")


@dataclass
class Rules:
    """Limits of the first pass: lengths in characters, densities as shares."""

    short: int = 70
    long: int = 200
    few_stop_words: float = 0.10
    many_stop_words: float = 0.15
    most_links: float = 0.33


@dataclass
class Block:
    """A run of text between block tags. ``label`` is True for text, False for what surrounds it."""

    article: int
    around: bool
    heading: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    label: bool | None = None
    leaning: bool = False
    wrappers: tuple[int, ...] = ()  # elements around it, outermost first, that may mark it as around


def _hidden(attributes: str) -> bool:
    return any(name.lower() == "hidden" or name.lower() == "aria-hidden"
               and value.strip("\"'").lower() == "true" for name, value in _MARKS.findall(attributes))


def _marked(attributes: str) -> bool:
    """Whether an element's attributes say that it stands beside the article or is hidden."""
    if _hidden(attributes):
        return True
    for name, value in _MARKS.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role") and any(map(_names_surroundings, value.split())):
            return True
    return False


def _names_surroundings(name: str) -> bool:
    """Whether a class like ``cookie-notice`` names surroundings; ``share-price`` does not."""
    words = [w.lower() for w in _WORD.findall(name)]
    return any(w in _AROUND_WORDS for w in words) and all(
        w in _AROUND_WORDS or w in _PLACE_WORDS for w in words)


def _is_block(name: str) -> bool:
    """Whether a class can mark the element: not one that never closes, nor one within a sentence."""
    return name in _BESIDE or "-" in name


def blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in order, with white space made plain."""
    found: list[Block] = []
    # Name, whether around the article, article number, wrappers.
    open_tags: list[tuple[str, bool, int, tuple[int, ...]]] = []
    links, articles, last_break, at = 0, 0, -1, 0
    now = Block(0, False, False)

    def close(heading: bool = False) -> Block:
        now.text = " ".join("".join(now.pieces).split())
        if now.text:
            found.append(now)
        top = open_tags[-1] if open_tags else ("", False, 0, ())
        return Block(top[2], top[1], heading, wrappers=top[3])

    def add(raw: str) -> None:
        if raw:
            text = unescape(raw)
            now.pieces.append(text)
            if links:
                now.linked += len(text.strip())

    end = len(html)
    while at < end:
        tag = _TAG.search(html, at)
        if not tag:
            add(html[at:])
            break
        add(html[at:tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        if name in _SILENT and not closing:
            if not attributes.endswith("/"):
                stop = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                at = stop.end() if stop else end
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            if last_break >= 0 and not html[last_break:tag.start()].strip():
                now = close()
            now.pieces.append(" ")
            last_break = at
        elif name in _BLOCKS or (not closing and _is_block(name) and _marked(attributes)):
            links = 0
            if closing:
                if any(t[0] == name for t in open_tags):
                    while open_tags.pop()[0] != name:
                        pass
                now = close()
            elif name == "hr":
                now = close()
            else:
                if name == "p" and open_tags and open_tags[-1][0] == "p":
                    open_tags.pop()
                _, around, article, wrappers = open_tags[-1] if open_tags else ("", False, 0, ())
                if name in ("article", "main") and not article:
                    articles += 1
                    article = articles
                whole = name in ("html", "body", "article", "main")
                around = (around or name in _AROUND and name != "form"
                          or name == "header" and not article
                          or not whole and _hidden(attributes))
                if not around and (name == "form" or not whole and _marked(attributes)):
                    wrappers = (*wrappers, tag.start())
                open_tags.append((name, around, article, wrappers))
                now = close(name in _HEADINGS)
        elif closing and any(t[0] == name for t in open_tags):
            while open_tags.pop()[0] != name:
                pass
            now = close()
    close()
    return found


def _unwrap(found: list[Block], rules: Rules) -> None:
    """Decide which forms and elements with a marking class or id stand beside the article.

    All do if there is an article without them. Otherwise the one with most of the article in it is
    a wrapper of the page and no mark, and so on inwards. The article is the text in article and
    main elements, or else all long text without many links; a wrapper then must also hold more
    than half of the page's text.
    """
    article = [b for b in found if b.article and not b.around] or [
        b for b in found if not b.around and len(b.text) > rules.long
        and b.linked <= rules.most_links * len(b.text)]
    total = sum(len(b.text) for b in found if not b.around)
    while article and all(b.wrappers for b in article):
        sizes: dict[int, int] = {}
        for b in article:
            sizes[b.wrappers[0]] = sizes.get(b.wrappers[0], 0) + len(b.text)
        outer = max(sizes, key=sizes.__getitem__)
        if not article[0].article and 2 * sum(
                len(b.text) for b in found if b.wrappers[:1] == (outer,)) <= total:
            break
        for b in found:
            if b.wrappers and b.wrappers[0] == outer:
                b.wrappers = b.wrappers[1:]
    for b in found:
        b.around = b.around or bool(b.wrappers)


def _density(text: str) -> float:
    """Share of stop words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)


def _first_pass(block: Block, density: float, known_language: bool, rules: Rules) -> None:
    size = len(block.text)
    if block.around or block.linked > rules.most_links * size:
        block.label = False
    elif size < rules.short or block.heading:
        block.label = None if block.article or not block.linked else False
    elif density >= rules.many_stop_words and size > rules.long:
        block.label = True
    elif density >= rules.few_stop_words:
        block.leaning = True
    elif not block.article:
        block.label = not known_language and size > rules.long


def main_text(html: str | None, rules: Rules = Rules()) -> str:
    """The article of a page: its text blocks, joined by empty lines.

    The first pass decides blocks by where they stand, link density, length and the density of
    stop words, or without the last where no long block has any: the language is then unknown. Blocks it leaves open take the label of the nearest decided blocks before and
    after; between two different ones, headings follow the later block and the others the nearer
    one. Neighbours count only within the same article element. An article without any decided
    text in it is text as a whole.
    """
    found = blocks(html or "")
    _unwrap(found, rules)
    densities = [_density(b.text) for b in found]
    known_language = any(d >= rules.few_stop_words for b, d in zip(found, densities)
                         if len(b.text) > rules.long and not b.around)
    for b, density in zip(found, densities):
        _first_pass(b, density, known_language, rules)
    at, before, after = 0, {}, [None] * len(found)
    known: dict[int, tuple[int, bool]] = {}
    for b, i in zip(reversed(found), range(len(found) - 1, -1, -1)):
        after[i] = known.get(b.article)
        if b.label is not None and not (b.article and not b.label):
            known[b.article] = (i, b.label)
    out = []
    for at, b in enumerate(found):
        label = b.label
        if label is None:
            sides = [s for s in (before.get(b.article), after[at]) if s]
            if not sides:
                label = bool(b.article) or b.leaning
            elif len(sides) == 1 or sides[0][1] == sides[1][1]:
                label = sides[0][1]
            elif b.heading:
                label = sides[1][1]
            else:
                label = b.leaning or min(sides, key=lambda s: abs(s[0] - at))[1]
        elif not (b.article and not label):
            before[b.article] = (at, label)
        if label:
            out.append(b.text)
    return "\n\n".join(out)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """All columns of ``pages`` but ``html``, which :func:`main_text` turns into ``text``.

    A null or empty page has the empty text. A column that is already named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text(values: pd.Series) -> pd.Series:
        return values.map(main_text, na_action=None)

    others = [pages[f"`{c}`"] for c in pages.columns if c not in (html, "text")]
    return pages.select(*others, text(pages[html].cast("string")).alias("text"))
