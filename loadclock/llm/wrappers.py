"""Main text of web pages through wrappers inferred per host.

Pages of one host are made by the same templates.  Each page is read as a
stream of block tags and text slots, in which repeated groups are folded.  The
different streams of a host are aligned one after another: what both have stays
required, what only one has becomes optional, and repeated groups are aligned
inside.  The result is a union-free regular expression, the host's wrapper.

Its text slots are then labelled: slots in menus, headers, footers, side bars,
notices, adverts, forms and comments, slots whose text never changes and slots
that are mostly links are the template's; the others can hold the article.  Each
page's text comes from those in its article element, else in its main element,
else from all of them.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loadclock.llm import scan
from loadclock.sources.staging import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<svg(?=[\s/])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|button)(?=[\s/>]).*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))|\s(hidden)\b", re.I)

#: Tags inside running text; they end no block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr input".split()
)
#: Tags without content.
VOID = {"meta", "link", "hr", "base", "col", "area", "source", "track", "param", "embed"}
#: Tags that end an open one of the named kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that hold no article text.
TEMPLATE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "dialog", "menu"}
#: Words in a class, id or role that mark such elements.
TEMPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertisements sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs masthead header footer sidebar aside widget complementary contentinfo cookie cookies consent notice "
    "notices alert popup modal newsletter subscribe share sharing social related recommended comment comments respond "
    "discussion form search login signup pagination pager toolbar hidden".split()
)
#: Words that go with them in the name of such an element inside an article.  Other
#: words, as in "notice-period", make it a name of the article's own.
COMPANION_WORDS = set(
    "area articles bar block box button buttons container content form group inner item items left link links list inline "
    "module more panel posts right row section site slot top bottom unit us widget wrap wrapper".split()
)
COMMENT_WORDS = {"comment", "comments", "hidden"}
COMMENT_MARK = re.compile(r"\.comments?\b")


@dataclass
class Block:
    """Text of one slot: its path of open elements, and how much is links."""

    path: str
    text: str
    linked: int


@dataclass
class Page:
    stream: list[str] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def read_page(source: str) -> Page:
    """Block tags and text slots of a page, however badly it is closed."""
    page, stack, at = Page(), [], 0
    parts: list[str] = []
    links = linked = 0

    def end_block() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            page.blocks.append(Block("/".join(stack), text, linked))
            page.stream.append("#")
        parts.clear()
        linked = 0

    def close(index: int) -> None:
        while len(stack) > index:
            page.stream.append("/" + stack.pop())

    for token in _TOKEN.finditer(source):
        text, at = source[at : token.start()], token.end()
        parts.append(text)
        linked += len(text) if links else 0
        closing, name = token[2], (token[3] or "").lower()
        if name in INLINE:
            parts.append(" " if name == "br" else "")
            links += (0 if name != "a" else 1 if not closing else -1 if links else 0)
            continue
        if not name:
            continue
        end_block()
        if closing:
            open_names = [element.split(".")[0] for element in stack]
            if name in open_names:
                close(len(open_names) - 1 - open_names[::-1].index(name))
        elif name not in VOID:
            if stack and stack[-1].split(".")[0] in CLOSES.get(name, set()) | {"p"}:
                close(len(stack) - 1)
            inside = any(element.split(".")[0] in ("article", "main") for element in stack)
            element = name + _marks(name, token[4], inside)
            stack.append(element)
            page.stream.append(element)
    parts.append(source[at:])
    end_block()
    close(0)
    return page


def _marks(name: str, attributes: str, inside: bool) -> str:
    """The element's template words, which tell its slots from others.

    ``inside`` an article or main element, only names made of such words count.
    """
    words = set()
    for match in _ATTRIBUTE.finditer(attributes):
        for value in (match[2] or match[3] or match[4] or match[5] or "").lower().split():
            found = set(re.findall(r"[a-z]+", value))
            if not inside or found <= TEMPLATE_WORDS | COMPANION_WORDS:
                words |= found
    if name in ("html", "body"):
        return ""
    known = COMMENT_WORDS if name in ("main", "article") else TEMPLATE_WORDS
    return "".join(f".{word}" for word in sorted(words & known))


#: A wrapper: tags, slots ("#") and repeated groups (lists), each with whether
#: it is required.
Wrapper = list[tuple["str | list", bool]]


def fold_repeats(stream: list[str]) -> Wrapper:
    """The stream as a wrapper of one page: equal neighbours become a group."""
    root: Wrapper = []
    levels = [root]
    for token in stream:
        if token == "#":
            if not (levels[-1] and levels[-1][-1][0] == "#"):
                levels[-1].append(("#", True))
        elif token[0] != "/":
            levels.append([(token, True)])
        else:
            group = levels.pop()
            before = levels[-1][-1][0] if levels[-1] else None
            if isinstance(before, list) and before[0][0] == group[0][0]:
                levels[-1][-1] = (align(before, group), True)
            else:
                levels[-1].append((group, True))
    return root


def _name(item: tuple) -> str:
    return item[0] if isinstance(item[0], str) else f"<{item[0][0][0]}>"


def align(one: Wrapper, other: Wrapper) -> Wrapper:
    """The wrapper that both match: parts of one side alone turn optional."""
    merged: Wrapper = []
    names = [_name(x) for x in one], [_name(x) for x in other]
    for kind, a, b, c, d in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            for (x, needed), (y, also) in zip(one[a:b], other[c:d]):
                merged.append((x if isinstance(x, str) else align(x, y), needed and also))
        else:
            merged += [(x, False) for x, _ in one[a:b] + other[c:d]]
    return merged


def slots(wrapper: Wrapper, path: tuple[str, ...] = ()) -> Iterator[str]:
    """Paths of all text slots of a wrapper."""
    for item, _ in wrapper:
        if item == "#":
            yield "/".join(path)
        elif isinstance(item, list):
            yield from slots(item[1:], (*path, item[0][0]))


@lru_cache(maxsize=1 << 14)
def standing(path: str) -> tuple[int, tuple[str, ...]] | None:
    """Where a slot stands; None for the template's.

    2 for a slot in an article element, 1 for one in a main element, 0 for one
    in neither; and the elements with template words around the article.  Such
    words outside the main element name the page's layout and do not count.
    """
    elements = path.split("/")
    inside = next((i for i, e in enumerate(elements) if e in ("article", "main")), len(elements))
    tags = [e.split(".")[0] for e in elements]
    # An article's own header holds its title.
    if any(tag in TEMPLATE_TAGS and not (tag == "header" and i > inside) for i, tag in enumerate(tags)):
        return None
    level = 2 if "article" in elements else 1 if "main" in elements else 0
    core = elements.index("article") if level == 2 else inside if level else 0
    if any("." in e for e in elements[core:]):
        return None
    around = elements[elements.index("main") if "main" in elements[:core] else 0 : core] if level == 2 else []
    marked = tuple(e for e in around if "." in e)
    return None if any(COMMENT_MARK.search(e) for e in marked) else (level, marked)


def article_slots(wrapper: Wrapper, fixed: set[str], links: set[str]) -> list[str]:
    """Slots that can hold an article, given those with one text or mostly links.

    Fixed texts and links inside an article or main element belong to it.
    """
    found = ((path, standing(path)) for path in dict.fromkeys(slots(wrapper)))
    return [path for path, place in found if place and (place[0] or (path not in fixed and path not in links))]


def article_blocks(page: Page, chosen: set[str]) -> list[Block]:
    """The page's blocks in the chosen slots, of the innermost kind it has.

    If the page has an article element, or else a main element, only blocks
    inside count, whatever other pages of its host have.

    An article inside an element with template words is the page's own in a
    layout such as "has-sidebar", but a teaser in a side bar.  It counts if no
    article stands free and it has more text than the page has otherwise; of
    several, those inside the fewest such elements count.
    """
    found: dict[tuple[int, tuple[str, ...]], list[Block]] = {}
    for block in page.blocks:
        if block.path in chosen:
            found.setdefault(standing(block.path), []).append(block)
    free = next((found[level, ()] for level in (2, 1, 0) if (level, ()) in found), [])
    inside = [place for place in found if place[1]]
    if (2, ()) in found or not inside:
        return free
    return max(free, found[min(inside, key=lambda place: (len(place[1]), -_size(found[place])))], key=_size)


def _size(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, html) to (host, wrapper of the page, its slots outside template, article and main elements)."""
    for batch in batches:
        wrappers, found = [], []
        for value in batch.column(1):
            page = read_page(value.as_py() or "")
            wrappers.append(json.dumps(fold_repeats(page.stream)))
            free = [b for b in page.blocks if standing(b.path) == (0, ())]
            found.append(
                [{"path": b.path, "text": zlib.crc32(b.text.encode("utf-8", "replace")), "size": len(b.text), "linked": b.linked} for b in free]
            )
        kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64()), ("size", pa.int64()), ("linked", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(wrappers, pa.string()), pa.array(found, kind)], ["host", "wrapper", "slots"]
        )


def _merge(frame: pd.DataFrame) -> pd.DataFrame:
    """One wrapper for all rows of a group, most frequent first."""
    frame = frame.sort_values(["pages", "wrapper"], ascending=[False, True])
    merged = json.loads(frame["wrapper"].iloc[0])
    for wrapper in frame["wrapper"].iloc[1:]:
        merged = align(merged, json.loads(wrapper))
    return pd.DataFrame({"host": frame["host"].iloc[:1], "wrapper": [json.dumps(merged)], "pages": [frame["pages"].sum()]})


def _label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        chosen = [
            article_slots(json.loads(wrapper), set(fixed), set(links))
            for wrapper, fixed, links in zip(frame["wrapper"], frame["fixed"], frame["links"])
        ]
        yield pd.DataFrame({"host": frame["host"], "article": chosen})


def infer_wrappers(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(host, wrapper) and (host, article): each host's wrapper as JSON and the
    paths of the slots that can hold an article, from all pages (host, html).

    Equal page outlines of a host are counted first.  The rest are aligned in
    parts, then the parts' wrappers, so no task gets all outlines of a host.
    A slot is fixed if its text is the same on three or more different pages;
    copies of a page count once.
    """
    outlines = materialize(
        pages.select("host", "html").transform(
            scan.map_texts, _outline, "host string, wrapper string, slots array<struct<path: string, text: long, size: long, linked: long>>"
        ),
        "outlines",
    )
    result = "host string, wrapper string, pages long"
    different = outlines.groupBy("host", "wrapper").agg(F.count("*").alias("pages"))
    parts = different.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("part")).applyInPandas(_merge, result)
    wrappers = materialize(parts.groupBy("host").applyInPandas(_merge, result), "wrappers")
    texts = (
        outlines.select("host", F.xxhash64("slots").alias("page"), "slots")
        .dropDuplicates(["host", "page"])
        .select("host", "page", F.explode_outer("slots").alias("slot"))
        .groupBy("host", "slot.path")
        .agg(
            F.count_distinct("page").alias("n"), F.min("slot.text").alias("low"), F.max("slot.text").alias("high"),
            F.sum("slot.size").alias("size"), F.sum("slot.linked").alias("linked"),
        )
        .groupBy("host")
        .agg(
            F.collect_list(F.when((F.col("n") > 2) & (F.col("low") == F.col("high")), F.col("path"))).alias("fixed"),
            F.collect_list(F.when(2 * F.col("linked") > F.col("size"), F.col("path"))).alias("links"),
        )
    )
    known = wrappers.select("host", "wrapper").join(texts, "host")
    return wrappers.select("host", "wrapper"), materialize(
        known.mapInPandas(_label, "host string, article array<string>"), "article-slots"
    )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Article text for the last two columns, html and article slots."""
    for batch in batches:
        texts = []
        for source, chosen in zip(batch.columns[-2], batch.columns[-1]):
            wanted = set(chosen.as_py() or ())
            blocks = article_blocks(read_page(source.as_py()), wanted) if wanted and source.is_valid else []
            texts.append("\n".join(block.text for block in blocks))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], [*batch.schema.names[:-2], "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages``.

    Needs ``page_id``, ``url`` and ``html``.  ``text`` has the article's blocks
    in page order, one a line; it is empty for a null page or one without an
    article.  Pages without a host in their url are taken as one host's.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), "html")
    _, labels = infer_wrappers(rows)
    found = rows.join(labels, "host", "left").select("page_id", "url", "html", "article")
    schema = StructType([found.schema["page_id"], found.schema["url"]]).add("text", StringType())
    return found.transform(scan.map_texts, _extract, schema).withColumn("n_chars", F.length("text").cast("long"))
