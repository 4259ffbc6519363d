"""Extract the main text of web pages by their line-block distribution.

Markup is stripped to lines, one per block element. Text lengths are summed over a sliding
window of lines; where the sum surges the main text begins, and where it dives for good it ends.
Lines in menus, footers, adverts and the like are taken out before, and so is everything
outside an element that the page itself marks as its article. An element that holds the
article, or most of the text, never counts as one of these, whatever its class or tag.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.text import read_table

#: Lines summed, and the characters at which the sum surges on a page without a marked article.
WINDOW_LINES, SURGE_CHARS = 3, 86

#: Elements whose content is never page text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "button", "option"}

#: Elements around the main text rather than in it.
AROUND = {"nav", "footer", "aside", "form", "dialog", "menu"}

ARTICLE = {"article", "main"}

#: Elements that stay inside a line.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Words in class, id or role that mark an element as lying around the main text.
_LABEL = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|"
                    r"sidebar|menu|nav\w*|breadcrumbs?|footer|comments?|respond|share|social|related|newsletter|"
                    r"subscribe|complementary|contentinfo)(?:$|[\s_-])")
#: Classes and ids of parts that can be longer than the main text without being it.
_APART = re.compile(r"(?:^|\s)(?:comments?|respond|cookies?|consent)(?:$|[\s_-])")
#: A tag, comment or declaration begins. In a tag, a quote counts only right after an equals sign,
#: and one that is never closed doesn't count.
_MARKUP = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>")
#: A line that closes a text: it ends like a sentence and is no copyright notice.
_SENTENCE = re.compile(r"^(?!.*(?:©|copyright|all rights reserved)).*[.!?…。！？:;][\"'”’»)\]]*$", re.I | re.S)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _tokens(html: str) -> list[tuple[str, str]]:
    """('', text), ('<name', attributes) and ('</name', '') in page order, without raw content.

    The page is read once. A tag that never ends takes the rest of the page, as in a browser;
    raw content that never ends counts as text.
    """
    out, at, endless = [], 0, set()
    while start := _MARKUP.search(html, at):
        if start.start() > at:
            out.append(("", html[at:start.start()]))
        if start[0] in ("<!--", "<!", "<?"):
            close = "-->" if start[0] == "<!--" else ">"
            end = html.find(close, start.end())
            at = len(html) if end < 0 else end + len(close)
            continue
        tag = _TAG.match(html, start.start())
        if not tag:
            return out
        at, name = tag.end(), tag[2].lower()
        if name in RAW and not tag[1]:
            end = None if name in endless else re.compile(rf"</{name}\s*+>", re.I).search(html, at)
            if end:
                at = end.end()
            else:
                endless.add(name)
            continue
        out.append((f"<{tag[1]}{name}", tag[3]))
    if at < len(html):
        out.append(("", html[at:]))
    return out


def _ends(tokens: list[tuple[str, str]]) -> dict[int, int]:
    """Where each element that is closed ends."""
    open_: dict[str, list[int]] = {}
    ends = {}
    for k, (kind, _) in enumerate(tokens):
        if kind.startswith("</"):
            if open_.get(kind[2:]):
                ends[open_[kind[2:]].pop()] = k
        elif kind:
            open_.setdefault(kind[1:], []).append(k)
    return ends


def _labelled(attributes: str, label: re.Pattern[str]) -> bool:
    return bool(attributes) and any(label.search("".join(m.groups("")).lower()) for m in _MARKS.finditer(attributes))


def _is_around(name: str, attributes: str, in_article: bool) -> bool:
    if name in AROUND or name == "header" and not in_article:
        return True
    return name not in ARTICLE and name not in {"html", "body"} and _labelled(attributes, _LABEL)


def _holds_text(tokens: list[tuple[str, str]], ends: dict[int, int]) -> Callable[[int], bool]:
    """Tells whether the element at a token holds the marked article or most of the text.

    The marked article is the one with the most text of its own. Text in links, menus,
    asides, comments and cookie notices doesn't count, however long it is.
    """
    sizes, apart = [0], -1
    articles: list[int] = []
    for k, (kind, value) in enumerate(tokens):
        name = kind[1:]
        if name in ARTICLE:
            articles.append(k)
        elif kind and k > apart and k in ends and (name == "a" or name == "header" or name in AROUND - {"form"}
                                                   or _labelled(value, _APART)):
            apart = ends[k]
        sizes.append(sizes[-1] + (0 if kind or k <= apart else sum(map(len, value.split()))))
    own, open_ = {}, []
    for k in articles:
        end = ends.get(k, len(tokens))
        own[k] = sizes[end] - sizes[k]
        while open_ and ends.get(open_[-1], len(tokens)) < k:
            open_.pop()
        if open_:
            own[open_[-1]] -= own[k]
        open_.append(k)
    first = max(articles, key=own.__getitem__, default=0)
    last = ends.get(first, len(tokens)) if articles else len(tokens)

    def holds(k: int) -> bool:
        end = ends.get(k, k)
        return bool(articles) and k < first < end or (
            2 * (sizes[min(end, last)] - sizes[max(k, first)]) > sizes[last] - sizes[first])
    return holds


def lines(html: str) -> tuple[list[str], list[bool], bool]:
    """The page's lines, whether each may be main text, and whether an article is marked."""
    tokens = _tokens(html)
    ends = _ends(tokens)
    holds_text = _holds_text(tokens, ends)
    texts, inside, held = [], [], []
    skip = article = -1  # up to which token
    marked = any(kind[1:] in ARTICLE for kind, _ in tokens if kind)

    def close(usable: bool) -> None:
        text = re.sub(r"\s+", " ", unescape("".join(held))).strip()
        held.clear()
        if text:
            texts.append(text)
            inside.append(usable)

    for k, (kind, value) in enumerate(tokens):
        if not kind:
            held.append(value)
            continue
        name = kind.lstrip("</")
        around = (k > skip and not kind.startswith("</") and _is_around(name, value, k <= article)
                  and not holds_text(k))
        if name in INLINE and not around and k != skip:
            held.append(" " if name == "br" else "")
            continue
        close(k > skip and (not marked or k <= article))
        if around:
            skip = max(skip, ends.get(k, k))
        elif name in ARTICLE and not kind.startswith("</"):
            article = max(article, ends.get(k, len(tokens)))
    close(len(tokens) > skip and (not marked or len(tokens) <= article))
    return texts, inside, marked


def main_text(html: str | None) -> str:
    """Usable lines from the surge to the dive, joined by line feeds; empty for null or empty pages.

    The dive comes after the last line with which a window still reaches the surge. Lines right
    behind it that end like sentences close the text and stay, and so do the last lines if they
    don't fill a window. On a page with a marked article,
    and if no window reaches the surge, all usable lines are the text. Other lines are left out
    before the windows are summed, so an advert in mid-article ends nothing.
    """
    texts, inside, marked = lines(html or "")
    usable = [t for t, ok in zip(texts, inside) if ok]
    full = [at for at in range(len(usable)) if sum(map(len, usable[at:at + WINDOW_LINES])) >= SURGE_CHARS]
    if marked or not full:
        return "\n".join(usable)
    dive = full[-1] + 1
    # A window can begin before the line that fills it.
    dive += max(range(WINDOW_LINES), key=lambda k: len(usable[full[-1] + k]) if full[-1] + k < len(usable) else 0)
    while dive < len(usable) and _SENTENCE.search(usable[dive]):
        dive += 1
    if len(usable) - dive < WINDOW_LINES:
        dive = len(usable)
    return "\n".join(usable[full[0]:dive])


def page_text(html: Column) -> Column:
    """Column of main texts of a column of pages."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())
    return extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
