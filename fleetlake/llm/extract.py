"""Main text of web pages by the maximum-scoring run of words and tags.

Every word of a page brings one point, and every tag takes points off the words it holds: none for those that hold
articles, such as paragraphs, many for menus, adverts, footers and the like. The run with the highest sum, found in one
pass, is the content; parts inside it that score negative by themselves (notices, forms, comments) are left out. What a
tag takes off is learnt from pages whose own markup names the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import map_steps

TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>?|<[!?][^>]*>?", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose content is never text of the page.
SILENT = frozenset("head script style template noscript svg canvas iframe object select option textarea button".split())
# Elements within a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Parts of a page that are no article text, by element or by words in class, id and role. They mark what isn't article text
# inside the articles learnt from, and stand in for tags that no such page has.
APART = frozenset("nav header footer aside form dialog menu".split())
APART_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|nav\w*|menu|"
                         r"breadcrumbs?|header|footer|side-?bar|related|share|social|comments?|replies|disqus|newsletter|subscribe|"
                         r"signup|login|search|form|widget|copyright|complementary|navigation|contentinfo)(?:$|[\s_-])", re.I)
# Names that tell of a part elsewhere, such as has-comments or no-sidebar.
ABOUT_OTHERS = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without|show|hide)[_-]\S+")
PAGE_ROWS = 2000
UNKNOWN_APART = 3.0


def blocks(page: str) -> list[tuple[str, tuple[tuple[str, int], ...]]]:
    """(text, elements around it) of every block with text.

    An element is its tag, with its class, id and role if it has one, and the place where it starts.
    """
    out, stack, text, at = [], [], [], 0

    def end() -> None:
        found = re.sub(r"\s+", " ", html.unescape("".join(text))).strip(" ")
        if found:
            out.append((found, tuple(stack)))
        text.clear()

    while at < len(page):
        tag = TAG.search(page, at)
        text.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "br":
            text.append(" ")
        if not name or name in INLINE:
            continue
        end()
        if name in SILENT and not tag[1]:
            # Scripts may hold what looks like tags, so only their own end tag counts.
            close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif tag[1]:
            opened = [k for k, x in enumerate(stack) if x[0].split(" ")[0] == name]
            del stack[opened[-1] if opened else len(stack):]
        elif name not in VOID:
            if name == "p" and stack and stack[-1][0].split(" ")[0] == "p":
                stack.pop()
            names = " ".join(a or b or c for a, b, c in NAMES.findall(tag[3])).lower()
            stack.append((f"{name} {names}".strip(), tag.start()))
    end()
    return out


def _apart(element: str) -> bool:
    """Whether an element by its tag or names isn't article text."""
    tag, _, names = element.partition(" ")
    if tag in ("html", "body", "main"):
        return False
    names = ABOUT_OTHERS.sub("", names)
    if tag == "article":
        # An article may be named after its parts; only a plain name, such as comment, says what it is itself.
        return any(map(APART_NAMES.fullmatch, names.split()))
    return tag in APART or bool(APART_NAMES.search(names))


def _article(around: tuple[tuple[str, int], ...]) -> int | None:
    """The place of the outermost article among the elements around a block."""
    return next((k for k, (x, _) in enumerate(around) if x.split(" ")[0] == "article"), None)


def count_words(page: str) -> dict[str, tuple[int, int]]:
    """For each element of a page with an article: the words of article text in it, and the words that it keeps apart.

    Words that are no article text count for the outermost element around them that holds none: the menu, not its lists.
    """
    found = [(text.count(" ") + 1, around, _article(around)) for text, around in blocks(page)]
    if all(k is None for _, _, k in found):
        return {}
    good = [k is not None and not any(_apart(x) for x, _ in around) for _, around, k in found]
    holders = {x for (_, around, _), is_good in zip(found, good) if is_good for x in around}
    out = defaultdict(lambda: (0, 0))
    for (words, around, _), is_good in zip(found, good):
        for element in around if is_good else [x for x in around if x not in holders][:1]:
            inside, outside = out[element[0]]
            out[element[0]] = (inside + words, outside) if is_good else (inside, outside + words)
    return dict(out)


def learn_scores(pages: DataFrame, rows: int = PAGE_ROWS) -> dict[str, float]:
    """What each element takes off a word in it, from at most ``rows`` pages (page_id, html) chosen by a hash of their ids."""
    def run(step):
        found = [(k, *v) for page in step.column("html").to_pylist() for k, v in count_words(page or "").items()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), (pa.string(), pa.int64(), pa.int64()))],
                                          ["element", "inside", "outside"]) if found else None

    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(rows)
    labelled = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").select("html")
    counted = (map_steps(labelled, "html", run, "element string, inside long, outside long")
               .groupBy("element").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).where("inside + outside >= 50"))
    return {r["element"]: max(0.0, math.log((r["outside"] + 0.5) / (r["inside"] + 0.5))) for r in counted.collect()}


def best_run(values: list[float]) -> tuple[int, int]:
    """Start and end of the run with the highest sum, the earliest of equal ones; (0, 0) if no value is positive."""
    best, run, start, span = 0.0, 0.0, 0, (0, 0)
    for k, value in enumerate(values):
        if run <= 0:
            run, start = 0.0, k
        run += value
        if run > best:
            best, span = run, (start, k + 1)
    return span


def main_text(page: str, scores: dict[str, float]) -> str:
    """The blocks of the best run, one per line; empty if no block scores positive.

    Where a page names its article, words elsewhere count against the run, and what stands apart within the article
    doesn't end it.
    """
    found = blocks(page)
    places = [_article(around) for _, around in found]
    named = any(k is not None for k in places)
    values, kept = [], []
    for (text, around), k in zip(found, places):
        taken = sum(scores[x] if x in scores else UNKNOWN_APART * _apart(x) for x, _ in around)
        each = -1.0 if named and k is None else max(1.0 - taken, -1.0)
        kept.append(each > 0)
        values.append((max(each, 0.0) if k is not None else each) * (text.count(" ") + 1))
    return "\n".join(found[k][0] for k in range(*best_run(values)) if kept[k])


def extract(pages: DataFrame, scores: dict[str, float]) -> DataFrame:
    """page_id, url and text of every page; a null html gives an empty text, and other columns are ignored."""
    def run(step):
        return pa.RecordBatch.from_arrays([step.column("page_id"), step.column("url"),
                                           pa.array([main_text(x or "", scores) for x in step.column("html").to_pylist()], pa.string())],
                                          ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    return map_steps(rows, "html", run, f"page_id {dict(rows.dtypes)['page_id']}, url string, text string")
