"""The main text of web pages, found by how much text each tag path carries.

A page's text is grouped by the path of block elements that it stands in. A path's value is its text outside links
for each run of text, raised by punctuation: article paths hold long, punctuated runs, menus hold links, and
notices and footers hold little. Values are smoothed along the tree of paths, so that headings profit from the
paragraphs beside them. Text on paths that reach a share of the best value tells which containers hold the article, and all of
these is kept: an article's lists and tables are short, but part of it. Elements that name themselves as surroundings by tag, class, id or role are
left out first, as a sidebar or a comment can be written like an article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from casetally.llm.batches import bounded_slices

#: Markup; an unfinished comment or tag runs to the end of the page, as in a browser.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|template|noscript|iframe|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^"'>])*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
#: Any attribute with its whole value, so that names are never looked for inside values.
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|[^\s"'>]+))?""")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？]")
#: Elements that break text into blocks and make up the path.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A new one of these ends an open one that nothing but inline elements separates from it.
SELF_ENDING = {"head": BLOCKS, "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Elements that hold no article text.
BOILERPLATE = frozenset("head nav aside footer menu dialog button select".split())
#: Elements that usually hold none, though some sites put the whole page into one.
FORMS = frozenset({"form", "fieldset"})
#: Elements that are parts of a text; what holds them is its container. A table's cell may be one, as in pages laid out by tables.
PARTS = frozenset("""address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary table tbody
    tfoot thead tr ul""".split())
#: Words of a class, id or role that mark what surrounds an article. "widget" isn't one: page builders call every part so.
SURROUNDINGS = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notices pager pagination popup promo promotion related reply replies search share sharing sidebar signup
    skip social sponsor sponsored subscribe subscription toolbar""".split())


#: Words that may stand beside one of SURROUNDINGS in a name; with any other word, as in search-results, the name means something else.
GENERIC = frozenset("""area bar block bottom box button buttons card column container content field group inner items left links list
    main message module outer page panel right row section site small text top widget wrap wrapper""".split())
#: Words for what never holds the text of a page, however long it is beside a short one.
NEVER_TEXT = frozenset("breadcrumb breadcrumbs contentinfo cookie cookies footer gdpr nav navbar navigation pager pagination".split())
#: Characters that an advert or a notice hardly ever has.
LONG_TEXT = 500
HEADINGS = frozenset("h1 h2 h3".split())
#: A class that starts with one of these tells what is beside the element, as in has-sidebar.
BESIDE = frozenset("has no with without".split())


class Block(NamedTuple):
    """A run of text, the number of the element that it stands in, and how many of its characters are in links."""

    text: str
    element: int
    linked: int


class Elements:
    """The block elements of a page in order of their start; number 0 is the page itself."""

    def __init__(self) -> None:
        self.tags, self.parents, self.named = [""], [0], [""]
        self.paths, self._numbers = [0], {}  # elements with the same tags down to them share a path's number
        self.path_parents = [0]

    def add(self, tag: str, parent: int, named: str) -> int:
        path = self._numbers.setdefault((self.paths[parent], tag), len(self.path_parents))
        if path == len(self.path_parents):
            self.path_parents.append(self.paths[parent])
        self.paths.append(path)
        self.tags.append(tag)
        self.parents.append(parent)
        self.named.append(named)
        return len(self.tags) - 1

    def surroundings(self, blocks: list[Block]) -> list[bool]:
        """Which elements are named as surroundings, or lie in one that is, and hold neither an article nor most of the text.

        An article counts if it has half the text of the page's longest: teasers and comments are often marked as articles too.
        Most of the text counts beside an article only if that is a mere teaser to it, as an advert can be longer than a short article.
        """
        sizes, marked = [0] * len(self.tags), [0] * len(self.tags)  # characters, and those of them in an article or main element
        in_article = [False] * len(self.tags)
        for i, tag in enumerate(self.tags):
            in_article[i] = in_article[self.parents[i]] or tag in ("article", "main")
        for block in blocks:
            sizes[block.element] += len(block.text)
            marked[block.element] += len(block.text) * in_article[block.element]
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
            marked[self.parents[i]] += marked[i]
        longest = max((size for tag, size in zip(self.tags, sizes) if tag == "article"), default=0)

        def is_spared(i: int) -> bool:
            if sizes[i] and (self.tags[i] == "main" or self.tags[i] == "article" and 2 * sizes[i] >= longest):
                return True
            beside = marked[0] - marked[i]
            return 2 * sizes[i] > sizes[0] and (not beside or sizes[i] >= max(LONG_TEXT, 5 * beside))

        spared = [is_spared(i) for i in range(len(sizes))]
        for i in range(len(sizes) - 1, 0, -1):
            spared[self.parents[i]] |= spared[i]
        out = [False] * len(sizes)
        for i in range(1, len(sizes)):
            out[i] = out[self.parents[i]] or self.named[i] == "never" and not marked[i] or bool(self.named[i]) and not spared[i]
        return out

    def path_values(self, blocks: list[Block]) -> list[float]:
        """Each path's value: its text outside links a block, raised by punctuation, or half of what a path one step away has."""
        sums = [[0, 0, 0] for _ in self.path_parents]
        for block in blocks:
            total = sums[self.paths[block.element]]
            total[0] += max(0, len(block.text) - block.linked)
            total[1] += len(PUNCTUATION.findall(block.text)) if 2 * block.linked < len(block.text) else 0
            total[2] += 1
        values = [chars / n * (1 + points / n) if n else 0.0 for chars, points, n in sums]
        # A path's number is larger than its parent's, so two passes carry every value through the whole tree.
        for path in range(len(values) - 1, 0, -1):
            parent = self.path_parents[path]
            values[parent] = max(values[parent], values[path] / 2)
        for path in range(1, len(values)):
            values[path] = max(values[path], values[self.path_parents[path]] / 2)
        return values

    def content(self, blocks: list[Block], share: float) -> list[Block]:
        """The blocks in the containers that hold the article.

        Those are the containers with at least ``share`` of the valuable text that the fullest one has; a container in an article or
        main element stands for all of it, and if that is the fullest, text elsewhere is no part of the article. Text between
        containers of the article belongs to it unless it is links, and so does a heading in a box beside them.
        """
        values = self.path_values(blocks)
        least = share * max((values[self.paths[b.element]] for b in blocks), default=0)
        around = [0] * len(self.tags)  # the outermost article around each element, or else the outermost main element
        box = list(range(len(self.tags)))  # the container of each element's text
        for i, tag in enumerate(self.tags):
            above = around[self.parents[i]]
            around[i] = i if tag == "article" and self.tags[above] != "article" or tag == "main" and not above else above
            box[i] = around[i] or (box[self.parents[i]] if tag in PARTS else i)
        held: dict[int, int] = defaultdict(int)
        for block in blocks:
            held[box[block.element]] += (len(block.text) - block.linked) * (values[self.paths[block.element]] >= least)
        best = max(held, key=lambda i: held[i], default=0)
        chosen = {i for i, chars in held.items() if chars >= share * held[best] and (around[i] or not around[best])}
        inside, shared = [False] * len(self.tags), {self.parents[i] for i in chosen}
        for i in range(len(inside)):
            inside[i] = i in chosen or inside[self.parents[i]]
        kept = [i for i, b in enumerate(blocks) if inside[b.element]]

        def belongs(i: int, block: Block) -> bool:
            if inside[block.element]:
                return True
            if around[best] or 2 * block.linked >= len(block.text):
                return False
            parent = self.parents[box[block.element]]
            heads = self.tags[block.element] in HEADINGS and parent in shared and self.tags[parent] not in ("", "html", "body")
            return kept[0] < i < kept[-1] or heads

        return [b for i, b in enumerate(blocks) if belongs(i, b)]


def _is_hidden(tag: str, attributes: dict[str, str], inside_article: bool) -> bool:
    if tag in BOILERPLATE or tag == "header" and not inside_article:
        return True
    return tag not in ("html", "body") and ("hidden" in attributes or "true" in attributes.get("aria-hidden", "").lower())


def _named_surrounding(tag: str, attributes: dict[str, str]) -> str:
    """Empty, unless the element names itself as surroundings; ``never`` if no article is ever in such."""
    if tag in FORMS:
        return "maybe"
    found = ""
    if tag not in ("html", "body", "article", "main"):
        for name in " ".join(attributes.get(a, "").strip("\"'") for a in ("class", "id", "role")).split():
            words = [w.lower() for w in WORDS.findall(name)]
            if words and words[0] not in BESIDE and not SURROUNDINGS.isdisjoint(words) and SURROUNDINGS.union(GENERIC).issuperset(words):
                found = "maybe" if NEVER_TEXT.isdisjoint(words) else "never"
    return found


def text_blocks(page: str) -> tuple[list[Block], Elements]:
    """The page's blocks of text in order, without surroundings, and its elements.

    If nothing but named surroundings has text, theirs is returned.
    """
    blocks: list[Block] = []
    elements = Elements()
    path: list[str] = []
    numbers = [0]  # of the page and the elements in path
    hidden_from: int | None = None  # depth of the outermost hidden element that is open
    pieces: list[str] = []
    links: list[str] = []  # those of the pieces that stand in links
    in_link = False
    articles = 0  # article and main elements in path

    def finish() -> None:
        if text := " ".join(html.unescape("".join(pieces)).split()):
            blocks.append(Block(text, numbers[-1], min(len(text), len(" ".join(html.unescape("".join(links)).split())))))
        pieces.clear()
        links.clear()

    def leave(depth: int) -> None:
        nonlocal hidden_from, articles
        finish()
        articles -= sum(tag in ("article", "main") for tag in path[depth:])
        del path[depth:], numbers[depth + 1:]
        if hidden_from is not None and hidden_from >= depth:
            hidden_from = None

    end = 0
    for found in MARKUP.finditer(page):
        if hidden_from is None:
            pieces.append(page[end:found.start()])
            if in_link:
                links.append(pieces[-1])
        end = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "a":
            in_link = not found["close"]
        if tag == "br" or found["raw"]:
            pieces.append(" ")
        if tag not in BLOCKS and tag not in BOILERPLATE:
            continue
        if found["close"]:
            if tag in path:
                leave(len(path) - 1 - path[::-1].index(tag))
            continue
        if path and tag in SELF_ENDING.get(path[-1], ()):
            leave(len(path) - 1)
        finish()
        if tag not in VOID:
            named = ""
            if hidden_from is None:
                # Of an attribute given twice, browsers take the first.
                attributes = {name.lower(): value for name, value in reversed(ATTRIBUTE.findall(found["attributes"]))}
                if _is_hidden(tag, attributes, articles > 0):
                    hidden_from = len(path)
                named = _named_surrounding(tag, attributes)
            path.append(tag)
            articles += tag in ("article", "main")
            numbers.append(elements.add(tag, numbers[-1], named))
    if hidden_from is None:
        pieces.append(page[end:])
    finish()
    left_out = elements.surroundings(blocks)
    return [b for b in blocks if not left_out[b.element]] or blocks, elements


def main_text(page: str | None, share: float = 0.2) -> str:
    """The page's main text: kept blocks in page order, joined by one space; empty for null or textless pages.

    ``share`` of the best path's value is what a path must reach, and of the fullest container's text a container.
    """
    blocks, elements = text_blocks(page or "")
    return " ".join(block.text for block in elements.content(blocks, share))


def extract_main_text(pages: DataFrame, keep: list[str], page: str = "html") -> DataFrame:
    """Columns ``keep`` and ``text``, the main text of every row's whole ``page``; a null page gives an empty text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "_html"):
                texts = pa.array(map(main_text, part.column("_html").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([*map(part.column, range(len(keep))), texts], [*keep, "text"])

    source = pages.select(*keep, pages[page].alias("_html"))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(extract, ", ".join([*kinds, "text string"]))
