"""Cut HTML into blocks of text, in time that grows with the page's length alone.

Tags are read by HTML's own rules: an attribute's value may be unquoted and
hold quotes, stray quotes belong to names, and a tag that never ends takes the
rest of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import unescape

# Element names that end a block, and those that never hold text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre "
    "search section select summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is no text of the page.  The latter ones may also close themselves.
RAW = frozenset("script style title textarea noscript iframe".split())
DRAWN = frozenset("template svg math object canvas".split())
CLOSED_BY_NEXT = {"p": frozenset(["p"]), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
                  "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "tr": frozenset(["tr", "td", "th"]), "option": frozenset(["option"])}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_SPACES = 9

VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
TOKEN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z])).*?(?:>|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|{VALUE})*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+""")


@dataclass(slots=True)
class Element:
    """An element with its number on the page and what its name and attributes say.

    ``odds`` are those of all enclosing elements together.  ``doubted`` is the
    innermost element, this one included, whose name is only telling if it holds no
    ``prose``.
    """

    name: str
    number: int
    odds: float
    marks: tuple[str, ...]
    doubted: Element | None = None
    prose: bool = False


@dataclass(slots=True)
class Block:
    """Text between two borders of blocks; ``linked`` characters of it are links."""

    text: str
    linked: int
    inside: tuple[Element, ...]


def attributes(text: str) -> dict[str, str]:
    """Lower-case attribute names with their values; the first of repeated names counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), "".join(values))
    return found


def tags(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """``(text before it, name, closing, attributes)`` for every tag; the last one has no name."""
    at = position = 0
    text: list[str] = []
    never_closed: set[str] = set()
    while token := TOKEN.search(html, position):
        text.append(html[at : token.start()])
        at = position = token.end()
        if not token[2]:
            continue
        name, closing = token[2].lower(), bool(token[1])
        hidden = name in RAW or (name in DRAWN and not token[3].endswith("/"))
        if hidden and not closing and name not in never_closed:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE).search(html, at)
            if end:
                at = position = end.end()
            elif name in RAW:
                at = position = len(html)
            else:
                never_closed.add(name)
            continue
        yield "".join(text), name, closing, token[3]
        text = []
    yield "".join([*text, html[at:]]), "", False, ""


def blocks_of(html: str | None, describe: Callable[[str, dict[str, str]], tuple[float, bool, tuple[str, ...]]]) -> list[Block]:
    """Text blocks of a page in order, with references decoded and white space joined.

    ``describe(name, attributes)`` gives what an element says about the text in
    it: log-odds, which are added up over enclosing elements, whether its name is
    doubtful, and some marks.  A block keeps the three innermost elements around it.
    """
    blocks: list[Block] = []
    stack = [Element("", 0, 0.0, ())]
    still_open: Counter[str] = Counter()
    elements = linked = 0
    pieces: list[str] = []
    in_link = False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, linked, tuple(stack[:-4:-1])))
            if stack[-1].doubted and text.count(" ") >= PROSE_SPACES and linked < len(text) / 2:
                stack[-1].doubted.prose = True
        pieces.clear()
        linked = 0

    def leave() -> str:
        name = stack.pop().name
        still_open[name] -= 1
        return name

    for text, name, closing, rest in tags(html or ""):
        pieces.append(text)
        linked += in_link * len(text)
        if name == "a":
            in_link = not closing
        elif name == "br":
            pieces.append(" ")
        if name and name not in BLOCKS:
            continue
        close_block()
        if name in EMPTY or not name:
            continue
        if closing:
            while still_open[name] and leave() != name:
                pass
            continue
        while stack[-1].name in CLOSED_BY_NEXT.get(name, ()) or (stack[-1].name == "p" and name != "p"):
            leave()
        elements += 1
        odds, doubtful, marks = describe(name, attributes(rest) if rest else {})
        element = Element(name, elements, stack[-1].odds + odds, marks, stack[-1].doubted)
        element.doubted = element if doubtful else element.doubted
        stack.append(element)
        still_open[name] += 1
    return blocks
