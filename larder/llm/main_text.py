"""Extract the main text of web pages by the ratios of their tag paths.

All text blocks with the same path from the root share one judgement: how much
text and how much punctuation the path holds per block.  Running text has both;
menus, buttons and captions have little.  The two ratios are smoothed over the
page, multiplied, and compared with the page's mean.  The smallest element that
holds all blocks on the chosen paths is the article, or else the article or main
element around it; a quote or a list alone is none.  Headings and short
paragraphs inside it belong to it; menus, notices, adverts, forms and reader
comments inside it don't.  An element named like these but around most of the page's
running text is only a wrapper.

Names count only if they say nothing else: ``related-posts`` names page furniture,
``related-work`` a part of a text.  Headings and paragraphs are never judged by name, and a
section named like a menu must also look like one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HIDDEN_TAGS = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
FURNITURE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
FURNITURE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus dropdown"
    " footer gdpr login menu modal nav navbar navigation newsletter notice notification pagination pager popup promo promoted promotion"
    " related recommended reply replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split()
)
# Words that may stand beside these in a name, as they only tell where or what part it is.
PLACE_NAMES = frozenset(
    "article articles bar block body bottom box button buttons col column container content desktop fixed global group icon icons inline inner item items"
    " left link links list main mobile module more outer page panel post posts primary right row secondary section site small sticky stories story text title"
    " top unit us view wrap wrapper".split()
)
PAGE_HEADER_NAMES = frozenset("header masthead".split())
# Furniture that consists of links, or of a few words.
MENU_NAMES = frozenset("breadcrumb breadcrumbs dropdown login menu nav navbar navigation pager pagination search share sharing skip social toolbar".split())
NEVER_NAMED = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 p pre".split())
OTHER_TEXTS = frozenset("comment comments disqus recommended related replies reply respond".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARTS_OF_TEXT = frozenset("blockquote dd details dl dt figure li ol p pre ul".split())
MENU_CHARACTERS = 100
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？…]")


@dataclass
class Element:
    tag: str
    number: int
    path: str
    furniture: bool
    other_text: bool = False
    menu: bool = False


@dataclass
class Block:
    parents: tuple[Element, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Reader(HTMLParser):
    """Collects the text blocks of a page with the open elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[Element] = [Element("", 0, "", False)]
        self.blocks: list[Block] = []
        self.current: Block | None = None
        self.hidden: list[str] = []
        self.in_link = False
        self.count = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.append(tag)
            elif self.hidden == ["head"] and tag in ("body", "article", "main", "div", "p", "h1", "nav", "header"):
                self.hidden.clear()
            elif tag in ("script", "style", "title"):
                self.hidden.append(tag)
            if self.hidden:
                return
        if tag in HIDDEN_TAGS:
            self.hidden.append(tag)
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.handle_data(" ")
        elif tag in BLOCK_TAGS:
            self._close({"p"} | CLOSED_BY.get(tag, set()))
            self._open(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            for k in range(len(self.stack) - 1, 0, -1):
                if self.stack[k].tag == tag:
                    del self.stack[k:]
                    self.current = None
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.current is None:
            if data.isspace():
                return
            self.current = Block(tuple(self.stack))
            self.blocks.append(self.current)
        self.current.parts.append(data)
        self.current.linked += len(data) * self.in_link

    def _close(self, tags: set[str]) -> None:
        """End open elements that a new one implies to be over."""
        self.current = None
        while self.stack[-1].tag in tags:
            self.stack.pop()

    def _open(self, tag: str, attrs: dict[str, str | None]) -> None:
        if tag == "hr":
            return
        above = self.stack[-1]
        named = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        names = set() if tag in NEVER_NAMED else furniture_words(named)
        inside = any(e.tag in ("article", "main") for e in self.stack)
        page_header = (tag == "header" or bool(names & PAGE_HEADER_NAMES)) and not inside
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
        whole = tag in ("html", "body", "article", "main")
        marked = hidden or page_header or tag in FURNITURE_TAGS or (attrs.get("role") or "").lower() in FURNITURE_ROLES
        by_name = bool(names & FURNITURE_NAMES) and not whole
        other_text = hidden or tag in ("aside", "footer", "nav") or bool(names & OTHER_TEXTS)
        menu = by_name and not marked and names & FURNITURE_NAMES <= MENU_NAMES
        self.count += 1
        self.stack.append(Element(tag, self.count, f"{above.path}/{tag}.{named.strip()}", marked or by_name, other_text, menu))


def furniture_words(names: str) -> set[str]:
    """All words of those class names and ids that name nothing but page furniture."""
    found: set[str] = set()
    for name in names.split():
        words = {w.lower() for w in _NAME.findall(name)}
        furniture = words & (FURNITURE_NAMES | PAGE_HEADER_NAMES)
        if furniture and words - furniture <= PLACE_NAMES:
            found |= words
    return found


def main_text(html: str) -> str:
    """The article of a page: its blocks, in order, one per line."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    blocks = []
    for block in reader.blocks:
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            blocks.append(block)
    wrappers = _wrappers(blocks)
    blocks = [b for b in blocks if not _is_furniture(b.parents, wrappers)]
    if not blocks:
        return ""
    chosen = _content_paths(blocks)
    article = _article([b.parents for b in blocks if b.parents[-1].path in chosen])
    inside = [b for b in blocks if any(e.number == article for e in b.parents)]
    if any(e.number == article and e.tag in ("article", "main") for e in inside[0].parents):
        return "\n".join(b.text for b in inside)
    menus = _link_lists(inside, chosen)
    return "\n".join(b.text for b in inside if not any(e.number in menus for e in b.parents))


def _link_lists(blocks: list[Block], chosen: set[str]) -> set[int]:
    """Numbers of lists that hold hardly more than short links.

    They are judged as a whole, and only where no article element tells what belongs to
    the text; a list of linked sources has longer items or punctuation.
    """
    lists: defaultdict[int, list[Block]] = defaultdict(list)
    for block in blocks:
        for element in block.parents:
            if element.tag in ("ul", "ol") and block.parents[-1].path not in chosen:
                lists[element.number].append(block)
    short = lambda b: len(b.text) < 40 and not _PUNCTUATION.search(b.text)
    return {n for n, items in lists.items() if sum(b.linked for b in items) > 0.6 * sum(len(b.text) for b in items) and all(map(short, items))}


def _wrappers(blocks: list[Block]) -> set[int]:
    """Numbers of elements that are named like furniture but aren't any.

    These are elements around most of the page's running text, and texts named like menus.

    Readers' comments can be longer than the article, so an element named like them
    must also hold a main or article element that isn't.
    """
    running: Counter[int] = Counter()
    every: Counter[int] = Counter()
    around_article, others, menus = set(), set(), set()
    for block in blocks:
        size = max(0, len(block.text) - block.linked) if _PUNCTUATION.search(block.text) else 0
        running[0] += size
        last = max((k for k, e in enumerate(block.parents) if e.tag in ("article", "main") and not e.other_text), default=0)
        for level, element in enumerate(block.parents):
            if element.furniture:
                running[element.number] += size
                every[element.number] += len(block.text)
                if element.menu:
                    menus.add(element.number)
                if level < last:
                    around_article.add(element.number)
                if element.other_text:
                    others.add(element.number)
    wrappers = {n for n, size in running.items() if 2 * size > running[0] and (n not in others or n in around_article)}
    # A part named like a menu that is mostly running text is a part of the article.
    return wrappers | {n for n in menus if running[n] > MENU_CHARACTERS and 2 * running[n] > every[n]}


def _is_furniture(parents: tuple[Element, ...], wrappers: set[int]) -> bool:
    """Whether a block lies in furniture; main and article end the mark of what is
    around them, but an article among comments or related texts doesn't."""
    marked = other = False
    for element in parents:
        if element.tag == "main" or (element.tag == "article" and not other and not element.other_text):
            marked = other = False
        if element.furniture and element.number not in wrappers:
            marked = True
            other = other or element.other_text
    return marked


def _article(chosen: list[tuple[Element, ...]]) -> int:
    """Number of the element that holds the article, from the parents of its blocks.

    Text outside the main element counts only if most of the chosen blocks are there.
    """
    in_main = [parents for parents in chosen if any(e.tag == "main" for e in parents)]
    if 2 * len(in_main) > len(chosen):
        chosen = in_main
    common = [same[0] for same in zip(*chosen) if len({e.number for e in same}) == 1]
    for element in reversed(common):
        if element.tag in ("article", "main"):
            return element.number
    holders = {parents[-1].number for parents in chosen}
    while len(common) > 1 and (common[-1].number in holders or common[-1].tag in PARTS_OF_TEXT | HEADINGS):
        common.pop()
    return common[-1].number


def _content_paths(blocks: list[Block]) -> set[str]:
    """Paths whose fused text and punctuation ratio is above the page's mean."""
    per_path: defaultdict[str, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for block in blocks:
        sums = per_path[block.parents[-1].path]
        sums[0] += 1
        sums[1] += len(block.text) - min(len(block.text), block.linked)
        sums[2] += len(_PUNCTUATION.findall(block.text))
    ratios = [(sums[1] / sums[0], sums[2] / sums[0]) for sums in (per_path[b.parents[-1].path] for b in blocks)]
    padded = [ratios[0], *ratios, ratios[-1]]
    smooth = [tuple((a[k] + 2 * b[k] + c[k]) / 4 for k in (0, 1)) for a, b, c in zip(padded, padded[1:], padded[2:])]
    fused: defaultdict[str, list[float]] = defaultdict(list)
    for block, (text, punctuation) in zip(blocks, smooth):
        fused[block.parents[-1].path].append(text * (1 + punctuation))
    means = {path: sum(values) / len(values) for path, values in fused.items()}
    threshold = sum(means.values()) / len(means)
    return {path for path, value in means.items() if value >= threshold}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, and ``n_chars`` to pages with ``html``.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by line breaks.  A null or empty page, and one
    without an article, has empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column("html")]
            others = [c for c in batch.schema.names if c not in ("html", "text", "n_chars")]
            columns = [batch.column(c) for c in others]
            texts = [t.encode("utf-8", "replace").decode() for t in texts]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*others, "text", "n_chars"])

    others = [f for f in pages.schema.fields if f.name not in ("html", "text", "n_chars")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "text string", "n_chars long"])
    return pages.mapInArrow(extract, schema)
