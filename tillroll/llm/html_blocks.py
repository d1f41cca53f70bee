"""Cut web pages into blocks of text, each with the elements that it lies in."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

#: Elements whose content is never read as text of the page.
HIDDEN = "script|style|title|textarea|template|noscript|svg|iframe|select"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>?""", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that lie within a line of text and don't end a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end open ones of the kinds listed, besides paragraphs.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}


@dataclass
class Block:
    """A text without markup inside, with the tags, classes and ids around it."""

    text: str
    around: frozenset[str]
    tag: str
    linked: float  # share of the text inside links


def names(attributes: str) -> list[str]:
    """The words of an element's classes, id and role."""
    return [word.lower() for value in NAMES.findall(attributes) for word in WORD.findall(value)]


class Reader:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open: list[tuple[str, list[str]]] = []
        self.around: Counter[str] = Counter()
        self.parts: list[str] = []
        self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag = self.open[-1][0] if self.open else ""
            self.blocks.append(Block(text, frozenset(self.around), tag, min(self.linked / len(text), 1.0)))
        self.parts, self.linked = [], 0

    def text(self, text: str) -> None:
        self.parts.append(html.unescape(text) if "&" in text else text)
        if self.links:
            self.linked += len(self.parts[-1])

    def leave(self) -> None:
        for name in self.open.pop()[1]:
            self.around[name] -= 1
            if not self.around[name]:
                del self.around[name]

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        ended = ENDS.get(tag, ())
        while self.open and (self.open[-1][0] == "p" or self.open[-1][0] in ended):
            self.leave()
        if tag not in EMPTY:
            self.open.append((tag, [tag, *names(attributes)]))
            self.around.update(self.open[-1][1])

    def end(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(self.links - (tag == "a"), 0)
            return
        self.end_block()
        if tag in self.around and any(tag == opened for opened, _ in reversed(self.open)):
            while self.open[-1][0] != tag:
                self.leave()
            self.leave()


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order; markup may be broken or missing."""
    reader, place, page = Reader(), 0, page or ""
    for markup in MARKUP.finditer(page):
        reader.text(page[place:markup.start()])
        place = markup.end()
        _, closing, tag, attributes = markup.groups()
        if tag:
            (reader.end(tag.lower()) if closing else reader.start(tag.lower(), attributes))
    reader.text(page[place:])
    reader.end_block()
    return reader.blocks
