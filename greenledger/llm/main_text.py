"""Main text of web pages from the distribution of text over their lines.

Markup is stripped to one line per block element.  Lines of menus, notices, forms and other
page furniture count as blank, as does what lies outside a page's only article element.  Summing
lengths over a window of lines shows where the text surges up from blank and where it dives
back; the stretches between those points whose lines are long enough are the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
LEAST_DENSITY = 0.5  # mean line length of a stretch, against that of the longest one
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)")
_NAMED = re.compile(r"(?:\b(?:class|id|role)\s*=\s*)(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer "
                    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td "
                    "tfoot th thead tr ul".split())
_FURNITURE = frozenset("aside button dialog footer form head iframe menu nav object select".split())
_NEVER_TEXT = frozenset("button footer head iframe menu nav select".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ROLES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|menu|"
                    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|repl(?:y|ies)|search|share|sharing|"
                    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_REPLIES = re.compile(r"comment|reply", re.I)
# Names that tell what a page has or allows, not what an element is: has-sidebar, comments-open.
_STATES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[-_]\S*|\S*[-_](?:open|closed|enabled|disabled))(?!\S)", re.I)
# Start tags that end an open element whose end tag was left out: what they end, and where the search stops.
_ITEMS, _LISTS = frozenset(["dd", "dt"]), _BLOCKS - {"address", "div", "p"}
_CELLS, _ROWS = frozenset(["td", "th"]), frozenset(["table", "tbody", "tfoot", "thead"])
_CLOSING = {"li": (frozenset(["li"]), _LISTS), "dd": (_ITEMS, _LISTS), "dt": (_ITEMS, _LISTS),
            "td": (_CELLS, _ROWS | {"tr"}), "th": (_CELLS, _ROWS | {"tr"}), "tr": (frozenset(["tr"]), _ROWS)}
_PARAGRAPH, _LIST_ENDS = frozenset(["p"]), frozenset(["menu", "ol", "ul"])


def _names(attributes: str) -> str:
    """Class, id and role of an element, without mere states."""
    return _STATES.sub(" ", " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)))


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is a menu, notice, form, comment or the like, by its name, class, id or role."""
    if name in _FURNITURE or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main"):
        return False
    return bool((_REPLIES if name == "article" else _ROLES).search(_names(attributes)))


def _element_ends(tags: list[tuple[str, bool]]) -> list[int]:
    """For each (name, is an end tag) the place of the tag that ends the element, by HTML's rules for omitted tags."""
    ends, held, count = [len(tags)] * len(tags), [], Counter()

    def end(wanted: frozenset[str], stops: frozenset[str], at: int) -> None:
        """End the innermost open element of ``wanted`` and all in it, unless one of ``stops`` is in between."""
        if not any(count[name] for name in wanted):
            return
        for k in range(len(held) - 1, -1, -1):
            name = tags[held[k]][0]
            if name in wanted:
                for place in held[k:]:
                    ends[place] = at
                    count[tags[place][0]] -= 1
                del held[k:]
                return
            if name in stops:
                return

    for at, (name, closes) in enumerate(tags):
        if not name:
            continue
        block = name in _BLOCKS or name in _FURNITURE
        if closes:
            end(frozenset([name]), _LIST_ENDS if name == "li" else frozenset() if block else _BLOCKS, at)
            continue
        if name in _BLOCKS:
            end(_PARAGRAPH, _BLOCKS, at)
        if name in _CLOSING:
            end(*_CLOSING[name], at)
        if name not in _VOID:
            held.append(at)
            count[name] += 1
    return ends


def page_lines(page: str) -> list[tuple[str, str]]:
    """One (text, kind) per block of the page in order.

    The kind is ``text``, ``links`` for a block that is mostly links, or empty for furniture and
    what lies outside the article element.
    """
    page = _HIDDEN.sub(" ", page)
    found = list(_TAG.finditer(page))
    tags = [((tag[2] or "").lower(), bool(tag[1])) for tag in found]
    ends = _element_ends(tags)
    starts = [i for i, tag in enumerate(tags) if tag == ("article", False)]
    article = starts[0] if len(starts) == 1 and not _REPLIES.search(_names(found[starts[0]][3])) else None
    titles = [i for i, tag in enumerate(tags) if tag == ("h1", False)]
    texts = [page[a:b] for a, b in zip([0, *(t.end() for t in found)], [*(t.start() for t in found), len(page)], strict=True)]
    before = list(accumulate(len(text.strip()) for text in texts))  # up to and with the text before each tag
    lines, words, linked, total, links, skipped_to = [], [], 0, 0, 0, -1

    def close(kind: str) -> None:
        nonlocal linked, total
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            lines.append((text, kind and ("links" if linked * 2 > total and article is None else kind)))
        words.clear()
        linked = total = 0

    def holds_article(i: int) -> bool:
        """Whether the element holds the article element or, without one, most of the page's text."""
        if article is not None:
            return i <= article < ends[i]
        if tags[i][0] in _NEVER_TEXT:
            return False
        if _REPLIES.search(_names(found[i][3])):  # long discussions outweigh the text they are about
            return any(i < title < ends[i] for title in titles)
        return (before[min(ends[i], len(before) - 1)] - before[i]) * 2 > before[-1]

    for i, (name, closes) in enumerate(tags):
        inside = article is None or article < i <= ends[article]
        words.append(texts[i])
        total += len(texts[i].strip())
        linked += len(texts[i].strip()) if links else 0
        if i < skipped_to:
            continue
        if i == skipped_to:
            close("")
        if name == "a":
            links = 0 if closes else 1
        elif name == "br":
            words.append(" ")
        if name in _BLOCKS or name in _FURNITURE:
            close("text" if inside else "")
            links = 0
        if (name and not closes and name not in _VOID and _is_furniture(name, found[i][3], article is not None and inside)
                and not holds_article(i)):
            close("text" if inside else "")
            skipped_to = ends[i]
    words.append(texts[-1])
    total += 1
    close("text" if skipped_to < len(tags) and (article is None or ends[article] == len(tags)) else "")
    return lines


def _dense_stretches(lines: list[tuple[str, str]]) -> list[int]:
    """Places of the article's lines."""
    lengths = [len(text) if kind == "text" else 0 for text, kind in lines]
    windows = [sum(lengths[max(0, i - WINDOW // 2):i + WINDOW // 2 + 1]) for i in range(len(lines))]
    stretches, now = [], []
    for i, size in enumerate([*windows, 0]):
        if size:
            now += [i] if lengths[i] else []
        elif now:
            stretches.append(now)
            now = []
    if not stretches:
        return []
    size = {held[0]: sum(lengths[i] for i in held) for held in stretches}
    longest = max(stretches, key=lambda held: size[held[0]])
    least = LEAST_DENSITY * size[longest[0]] / len(longest)
    kept = [i for held in stretches if size[held[0]] >= least * len(held) for i in held]
    return sorted(kept + [i for i in range(kept[0], kept[-1]) if lines[i][1] == "links"])


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    lines = page_lines(page or "")
    return "\n".join(lines[i][0] for i in _dense_stretches(lines))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars (code points).

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored.  A null or empty page,
    or one without an article, has an empty text.  A page that breaks off is read as far as it goes.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return (pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
