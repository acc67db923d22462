"""Main text of web pages by composite text density.

Every element of the page's tree gets a density: its characters per tag, lowered where many of them
belong to links. The subtree whose children have the largest sum of densities holds the article;
the title and further sections beside it belong to it too.
Lists of links whose density falls below the smallest one on the way from there to the page's body
are left out, as are elements that by their tag never hold article text.

Names say less than tags: a block named after comments or sharing may belong to the article's layout. So
names only raise a suspicion, and what the block holds decides.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*)(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_LEFT_OUT = frozenset("head nav footer aside form button select dialog menu svg object canvas audio video".split()) | _RAW
#: Words in class names, roles and ids of blocks, by how surely they are no part of the article: when
#: short or mostly links, unless most of the page, and always.
_APART = (
    frozenset("related recommended popular trending share sharing social follow notice alert banner promo subscribe menu footer widget tags".split()),
    frozenset(
        "ad ads advert adverts advertisement advertising sponsor sponsored sidebar nav navbar navigation breadcrumb breadcrumbs "
        "masthead cookie cookies consent popup modal newsletter complementary contentinfo".split()
    ),
    frozenset("comment comments disqus".split()),
)
_SHORT_BLOCK = 200
_NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PAGE = frozenset(("body", "html", "#page"))
_CLOSED_BY = {tag: frozenset({tag}) for tag in ("li", "option", "tr")} | {
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "td": frozenset({"td", "th"}),
    "th": frozenset({"td", "th"}),
}


@dataclass(slots=True)
class Element:
    name: str
    parent: "Element | None" = None
    left_out: bool = False
    suspicion: int = 0
    children: list = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    titles: int = 0
    articles: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _suspicion(name: str, attributes: str) -> int:
    """How surely an element is apart from the article by its names: 0 not at all, up to 3.

    Ids of sections name their subject, so only their classes and roles count. Of articles, only
    those that hold a reader's comment are suspicious.
    """
    if not attributes or name in _PAGE or name in _HEADINGS or name in _INLINE or name in ("main", "p"):
        return 0
    values = [value for kind, value in _NAMES.findall(attributes) if kind.lower() != "id" or name != "section"]
    words = {part.lower() for value in values for part in _NAME_PARTS.findall(value)}
    found = max((sure for sure, names in enumerate(_APART, 1) if not names.isdisjoint(words)), default=0)
    return found if name != "article" or found == 3 else 0


def parse(page: str) -> Element:
    """The page as a tree of elements and strings; unclosed and stray tags are tolerated."""
    root = current = Element("#page")
    at = 0
    is_open = Counter()  # open elements by name, so that no tag has to look for them

    def leave(element: Element) -> Element:
        is_open[element.name] -= 1
        return element.parent

    while match := _TOKEN.search(page, at):
        if match.start() > at:
            current.children.append(page[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        name = match[2].lower()
        if match[1]:
            if is_open[name]:
                while current.name != name:
                    current = leave(current)
                current = leave(current)
            continue
        if name not in _INLINE:
            while current.name == "p" or current.name in _INLINE and is_open["p"]:
                current = leave(current)
            if current.name in _CLOSED_BY.get(name, ()):
                current = leave(current)
        element = Element(name, current, name in _LEFT_OUT or name == "header" and current.name in _PAGE, _suspicion(name, match[3]))
        current.children.append(element)
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|$)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _VOID and not match[3].endswith("/"):
            current = element
            is_open[name] += 1
    if at < len(page):
        current.children.append(page[at:])
    return root


def _in_order(root: Element) -> list[Element]:
    """All elements that may hold article text, parents before children."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        found.append(element)
        waiting.extend(child for child in reversed(element.children) if isinstance(child, Element) and not child.left_out)
    return found


def _parts(element: Element) -> list[Element]:
    return [child for child in element.children if isinstance(child, Element) and not child.left_out]


def measure(elements: list[Element]) -> None:
    """Fill in the composite density of every element, and the sum over its children."""
    for element in reversed(elements):
        element.chars = element.tags = element.link_chars = element.link_tags = element.titles = element.articles = 0
        element.density = 0.0
        for child in element.children:
            if isinstance(child, str):
                element.chars += len("".join(child.split()))
            elif not child.left_out:
                element.chars += child.chars
                element.tags += child.tags + 1
                element.link_chars += child.link_chars
                element.link_tags += child.link_tags + (child.name == "a")
                element.titles += child.titles
                element.articles += child.articles
        if element.name == "a":
            element.link_chars = element.chars
        element.titles += element.name == "h1" and element.chars > 0
        element.articles += element.name in ("article", "main") and not element.suspicion
    page = elements[0]
    page_share = page.link_chars / page.chars if page.chars else 0.0
    for element in reversed(elements):
        chars, tags = element.chars, max(element.tags, 1)
        if chars:
            links, plain = max(element.link_chars, 1), max(chars - element.link_chars, 1)
            base = math.log(chars / plain * element.link_chars + page_share * chars + math.e)
            ratio = chars / links * tags / max(element.link_tags, 1)
            element.density = chars / tags * math.log(max(ratio, 1.0) + 1e-9) / math.log(base + 1.0)
        element.density_sum = sum(c.density for c in _parts(element) if c.name not in _INLINE)


def _leave_out_apart(elements: list[Element]) -> None:
    """Leave out blocks that are apart from the article by their names and by what they hold.

    A block with a title or an article inside is none of them. The page's own header stands outside
    the article, and the page has a title elsewhere.
    """
    page, inside, headers = elements[0], set(), []
    for element in elements:
        if element.name == "header" and id(element.parent) not in inside:
            headers.append(element)
        if element.name in ("article", "main", "header") or id(element.parent) in inside:
            inside.add(id(element))
    if page.titles > sum(header.titles for header in headers):
        for header in headers:
            header.left_out = True
    for element in elements:
        if element.suspicion and not element.titles and not element.articles:
            small = element.chars < _SHORT_BLOCK or 3 * element.link_chars > element.chars
            element.left_out |= (small, small or 2 * element.chars < page.chars, True)[element.suspicion - 1]


def _is_link_list(element: Element) -> bool:
    """Whether a block holds several links and nothing else; a linked heading is no list."""
    return element.name not in _INLINE and element.name not in _HEADINGS and element.link_tags > 1 and element.chars == element.link_chars


def _has_title(element: Element) -> bool:
    return any(e.name == "h1" and e.chars for e in _in_order(element))


def _article(best: Element) -> list[Element]:
    """``best`` and what belongs to it, in page order.

    That is all of an ``article`` element around it. Without one, it is the headings before it, all
    from the title on if that comes before, and blocks beside it that are about as dense:
    paragraphs, and sections that are not much smaller.
    """
    node = best
    while node is not None:
        if node.name == "article":
            return [node]
        node = node.parent
    found, node, titled = [best], best, _has_title(best)
    while node.parent is not None and node.name not in _PAGE:
        beside = _parts(node.parent)
        at = next(i for i, part in enumerate(beside) if part is node)
        like = [
            part.density >= best.density / 2 and (part.name == "p" or part.density_sum >= best.density_sum / 4) and not _is_link_list(part)
            for part in beside
        ]
        title = at if titled else next((i for i, part in enumerate(beside[:at]) if _has_title(part)), at)
        titled = titled or title < at
        before = [part for i, part in enumerate(beside[:at]) if i >= title or like[i] or part.name in _HEADINGS]
        found = before + found + [part for part, alike in zip(beside[at + 1 :], like[at + 1 :]) if alike]
        node = node.parent
    return found


def _blocks(element: Element, threshold: float) -> list[str]:
    """Text of the blocks below ``element``, in page order."""
    blocks: list[list[str]] = [[]]
    waiting: list = [element]
    while waiting:
        node = waiting.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(html.unescape(node))
        elif node.name == "br":
            blocks[-1].append(" ")
        elif not node.left_out:
            if node.name not in _INLINE:
                blocks.append([])
                waiting.append(None)
            waiting.extend(
                child
                for child in reversed(node.children)
                if isinstance(child, str) or not _is_link_list(child) or child.density >= threshold
            )
    joined = (" ".join("".join(block).split()) for block in blocks)
    return [block for block in joined if block]


def main_text(page: str | None) -> str:
    """The article of a page: blocks joined by an empty line; empty when there is no text.

    Character references are decoded, and white space inside a block becomes one space.
    """
    root = parse(page or "")
    elements = _in_order(root)
    measure(elements)
    _leave_out_apart(elements)
    elements = _in_order(root)
    measure(elements)
    best = max(elements, key=lambda e: (e.density_sum, e.name == "article"))
    threshold, node = best.density, best.parent
    while node is not None and node.name not in _PAGE:
        threshold, node = min(threshold, node.density), node.parent
    return "\n\n".join(block for part in _article(best) for block in _blocks(part, threshold))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """``id_col``, the columns in ``keep``, ``text`` and ``n_chars`` of every page.

    A null or empty page, and one that holds nothing but menus and the like, has an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("__html")]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "text", "n_chars"])

    source = pages.select(id_col, *keep, F.col(html_col).cast("string").alias("__html"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(extract, ", ".join([*fields, "text string", "n_chars bigint"]))
