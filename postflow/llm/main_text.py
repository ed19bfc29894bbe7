"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page's text blocks are nodes.  A classifier gives each block a cost for
calling it content and one for calling it boilerplate; these are its capacities
to the two terminals.  Edges join neighbouring blocks, and blocks with the same
parent element, with a capacity that falls with their distance in the document
tree.  The minimum cut is the labelling of all blocks with the lowest total cost.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postflow.session import table_path

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
# What speaks against an element's text, in hundredths like all costs: elements that never hold prose, parts around the main text, and weaker signs.
NEVER, BESIDE, PERHAPS = 2000, 700, 250
ELEMENTS = (
    dict.fromkeys("button head option select textarea title".split(), NEVER)
    | dict.fromkeys("aside dialog footer header menu nav".split(), BESIDE)
    | {"form": BESIDE}  # some frameworks put the whole page in a form
)
# Words in class, id and role that name such parts.
COMMENTS = frozenset("comment comments discussion disqus replies reply respond".split())
NAMES = dict.fromkeys(
    "ad ads advert advertisement advertising adverts alert breadcrumb breadcrumbs byline-links complementary consent contentinfo cookie cookies "
    "disclaimer dropdown footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notices notification pager "
    "pagination popup promo promoted promotion recommended related share sharing sidebar signup skip social sponsor sponsored subscribe subscription".split(),
    BESIDE,
) | dict.fromkeys("banner form hidden search tags toolbar widget widgets".split(), PERHAPS)
# Elements whose own text is a paragraph.
PARAGRAPHS = frozenset("blockquote body html p pre".split())
MAIN_NAMES = frozenset("article body content entry main post story text".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when one of the same group begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:[^\"'>]|\"[^\"]*\"|'[^']*')*/>|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)|<[!?][^>]*>?|<[a-zA-Z/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that tell an article's subject or a page's layout, not what an element is.
_SUBJECT = re.compile(r"(?:tag|category|has|with|no)[-_]")
_LAYOUT = re.compile(r".*[-_]wrap(?:per)?")


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    path: tuple[int, ...]  # the elements around it, from the outside
    main: bool
    against: int  # the strongest sign against it among the elements around it
    heading: bool
    paragraph: bool


class Element(NamedTuple):
    name: str
    number: int
    main: bool = False
    sure: int = 0  # what speaks against the text in it
    named: int = 0  # the same, from signs that main text inside, or most of the page's text, can outweigh


def _named(attributes: str) -> tuple[int, int, bool]:
    """What class, id and role say against an element's text, surely and perhaps, and whether they name main text.

    A name of several words is taken for what its last known word says, as in ``entry-footer`` and ``sidebar-content``.
    """
    sure = perhaps = 0
    main = False
    for found in _ATTRIBUTE.finditer(attributes):
        key, value = found[1].lower(), (found[2] or "").strip("\"'")
        if key == "hidden" and value != "until-found" or key == "style" and _UNSEEN.search(value):
            sure = NEVER
        if key not in {"class", "id", "role"}:
            continue
        for name in value.split():
            words, name = [w.lower() for w in _WORD.findall(name)], name.lower()
            known = [w for w in words if w in NAMES or w in MAIN_NAMES]
            if _SUBJECT.match(name):
                continue
            if COMMENTS.intersection(words):
                sure = max(sure, BESIDE)
            elif name in NAMES:
                cost = NAMES[name]
                sure, perhaps = max(sure, cost * (cost == BESIDE)), max(perhaps, cost)
            elif MAIN_NAMES.intersection(known) and _LAYOUT.fullmatch(name) or known and known[-1] in MAIN_NAMES:
                main = True
            elif known:
                perhaps = max(perhaps, NAMES[known[-1]])
    return sure, perhaps, main


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single spaces."""
    out: list[tuple[str, int, list[Element]]] = []
    open_: list[Element] = []
    parts: list[str] = []
    linked = number = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.append((text, linked, open_.copy()))
        parts.clear()
        linked = 0

    def said(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            if any(x.name == "a" for x in open_):
                linked += len(text)

    for token in _TOKEN.finditer(page):
        said(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            flush()
        elif name == "br":
            parts.append(" ")
        if token[2]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i].name == name), None)
            if depth is not None and (name in BLOCKS or not any(x.name in BLOCKS for x in open_[depth:])):
                del open_[depth:]
            continue
        if name in VOID:
            continue
        if name in BLOCKS and (p := next((i for i in range(len(open_) - 1, -1, -1) if open_[i].name in BLOCKS), None)) is not None:
            if open_[p].name == "p" or open_[p].name in CLOSES.get(name, ()):
                del open_[p:]
        number += 1
        sure, named, called = _named(token[4]) if token[4] and name not in {"html", "body"} else (0, 0, False)
        within = any(x.main for x in open_)
        if name in ELEMENTS and not (name == "header" and within):
            cost = ELEMENTS[name]
            sure, named = max(sure, cost * (name != "form")), max(named, cost)
        open_.append(Element(name, number, name in {"article", "main"} or called, sure, named))
    said(page[at:])
    flush()

    # Text that is not linked in each element that may be beside the main text, and on the whole page.
    prose: dict[int, int] = {}
    total = 0
    for text, links, around in out:
        if not any(x.sure for x in around):
            total += len(text) - links
            for x in around:
                if x.named:
                    prose[x.number] = prose.get(x.number, 0) + len(text) - links
    return [_block(text, links, around, {k for k, n in prose.items() if 2 * n > total}) for text, links, around in out]


def _block(text: str, linked: int, around: list[Element], outweighed: set[int]) -> Block:
    """A block with what the elements around it say; ``outweighed`` are those that hold most of the page's text."""
    main, named = False, 0
    for x in around:
        if x.main and not x.sure and (x.name in {"article", "main"} or named <= PERHAPS):
            main, named = True, 0  # main text may stand in a wrapper that is named after a part beside it
        elif x.number not in outweighed:
            named = max(named, x.named)
    inner = [x for x in around if x.name in BLOCKS]
    within = inner[-1].name if inner else "body"
    against = max(named, max((x.sure for x in around), default=0))
    return Block(text, linked, tuple(x.number for x in inner), main, against, within in {"h1", "h2", "h3", "h4", "h5", "h6"}, within in PARAGRAPHS)


def block_cost(block: Block) -> int:
    """Cost of calling a block boilerplate, less that of calling it content, in hundredths."""
    words = block.text.count(" ") + 1
    score = -150 + 10 * min(words, 40) - 600 * block.linked // max(1, len(block.text))
    return score + 500 * block.main * (block.against < BESIDE) + 100 * block.heading - block.against


def block_costs(blocks: list[Block]) -> list[int]:
    """The cost of each block.  On a page that marks no main text, paragraphs without links are content whatever their length."""
    costs = [block_cost(b) for b in blocks]
    if any(b.main and not b.against for b in blocks):
        return costs
    # 500 is more than all edges of a block together.
    return [max(c, 500) if b.paragraph and not (b.linked or b.against) else c for b, c in zip(blocks, costs, strict=True)]


def _edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    latest: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(blocks):
        near = {i - 1, latest.get(block.path[:-1], -1)} - {-1}
        for j in near:
            other = blocks[j].path
            common = next((k for k, (a, b) in enumerate(zip(block.path, other, strict=False)) if a != b), min(len(block.path), len(other)))
            yield j, i, 120 >> min(6, max(0, len(block.path) + len(other) - 2 * common - 2))
        latest[block.path[:-1]] = i


def minimum_cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each node is on the side of the source, whose capacity to it is its cost; a negative cost is one to the sink.

    A node whose cost outweighs all its edges is settled at once, and its edges then count as costs of its neighbours.
    For the others, flow is sent along all shortest paths of a length at a time until none is left.
    """
    costs, left = list(costs), [{} for _ in costs]
    for a, b, capacity in edges:
        if capacity:
            left[a][b] = left[a].get(b, 0) + capacity
            left[b][a] = left[b].get(a, 0) + capacity
    side: list[bool | None] = [None] * len(costs)
    around = [sum(x.values()) for x in left]
    waiting = list(range(len(costs)))
    while waiting:
        i = waiting.pop()
        if side[i] is None and (costs[i] > around[i] or -costs[i] >= around[i]):
            side[i] = costs[i] > around[i]
            for j, capacity in left[i].items():
                if side[j] is None:
                    costs[j] += capacity if side[i] else -capacity
                    around[j] -= capacity
                    del left[j][i]
                    waiting.append(j)

    rest = [i for i, x in enumerate(side) if x is None]
    while True:
        level = {i: 0 for i in rest if costs[i] > 0}
        queue, end = deque(level), None
        while queue:
            i = queue.popleft()
            if end is not None and level[i] >= end:
                break
            for j, capacity in left[i].items():
                if capacity and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
                    if costs[j] < 0:
                        end = level[j]
        if end is None:
            return [i in level if x is None else x for i, x in enumerate(side)]
        arcs, at = {i: list(left[i]) for i in level}, dict.fromkeys(level, 0)
        for source in [i for i, x in level.items() if not x]:
            path = [source]
            while path and costs[source] > 0:
                i = path[-1]
                if costs[i] < 0:
                    steps = list(zip(path, path[1:], strict=False))
                    flow = min(costs[source], -costs[i], *(left[a][b] for a, b in steps))
                    costs[source] -= flow
                    costs[i] += flow
                    for a, b in steps:
                        left[a][b] -= flow
                        left[b][a] += flow
                    path = [source]
                elif at[i] == len(arcs[i]):
                    path.pop()
                    if path:
                        at[path[-1]] += 1
                else:
                    j = arcs[i][at[i]]
                    if level.get(j) == level[i] + 1 and left[i][j]:
                        path.append(j)
                    else:
                        at[i] += 1


def main_text(page: str) -> str:
    """The text of a page's content blocks, joined by empty lines."""
    blocks = page_blocks(page)
    content = minimum_cut(block_costs(blocks), list(_edges(blocks)))
    return "\n\n".join(b.text for b, kept in zip(blocks, content, strict=True) if kept)


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``; a page without main text, or a null one, has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(spark.read.parquet(table_path(data_dir, "pages")))
