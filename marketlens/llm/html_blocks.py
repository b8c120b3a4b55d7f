"""Reading HTML into its leaf blocks: stretches of text without a block-level tag inside.

Broken markup is common, so this reads tags one by one and keeps a stack of
open elements; it never fails, and takes time in proportion to the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

_TAG = re.compile(
    r"""<!--.*?(?:-->|(?P<open_comment>\Z))
        |<svg\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>     # closed by itself: what follows is not part of it
        |<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b
        (?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|(?P<open_raw>\Z))
        |<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>
        |<[!?][^>]*+>""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
#: A tag or comment that the page breaks off in.
_BROKEN_OFF = re.compile(r"<(?=[a-z/!?]).*", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                    "q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SECTIONS = frozenset("article aside main nav section".split())
#: Elements that end where the next of their kind begins, and the elements that hold them.
_CLOSES = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table",
           "option": "select", "p": ""}


@dataclass(frozen=True)
class Element:
    name: str = ""
    block: str = ""                         # innermost element that is not inline
    section: str = ""                       # innermost article, section or the like
    linked: bool = False
    marks: frozenset[str] = frozenset()     # tags and names of this element and all around it

    def open(self, name: str, attributes: str) -> Element:
        """An element inside this one."""
        if name in _INLINE:
            return Element(name, self.block, self.section, self.linked or name == "a", self.marks)
        names = " ".join(next(filter(None, n), "") for n in _NAMES.findall(attributes))
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())
        # The header of an article holds its title; that of a page doesn't.
        tag = f"{name} of {self.section}" if name == "header" and self.section else name
        own = {f"in:{tag}", *(f"named:{w}" for w in words)} | ({f"names:{' '.join(words)}"} if words[1:] else set())
        return Element(name, name, name if name in _SECTIONS else self.section, self.linked,
                       self.marks if own <= self.marks else self.marks | own)


@dataclass
class Block:
    text: str
    element: Element
    linked: float           # share of its characters that lie in links


def leaf_blocks(page: str) -> list[Block]:
    """Blocks with text, in page order; character references are decoded, white space is one space."""
    blocks: list[Block] = []
    path = [Element()]
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    in_links = 0

    def finish() -> None:
        nonlocal in_links
        if text := " ".join("".join(parts).split()):
            blocks.append(Block(text, path[-1], min(1.0, in_links / len(text))))
        parts.clear()
        in_links = 0

    def add(raw: str) -> None:
        nonlocal in_links
        if raw:
            parts.append(html.unescape(raw))
            if path[-1].linked:
                in_links += len(parts[-1].strip())

    def leave(name: str, inside: str = "") -> None:
        if not is_open[name]:
            return
        holders = inside.split()
        for i in range(len(path) - 1, 0, -1):
            if path[i].name == name:
                is_open.subtract(e.name for e in path[i:])
                del path[i:]
                return
            if path[i].name in holders:
                return

    done = 0
    # Behind the last ">" no tag can end; looking for one there from every "<" would take quadratic time.
    for m in _TAG.finditer(page, 0, page.rfind(">") + 1):
        add(page[done:m.start()])
        done = m.end()
        if m["open_comment"] is not None or m["open_raw"] is not None:
            done = len(page)
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name not in _INLINE:
            finish()
        if m["close"]:
            leave(name)
            continue
        if name not in _INLINE:
            leave("p", "article aside body blockquote button div footer form header li main nav section td th")
            if name in _CLOSES:
                leave(name, _CLOSES[name] or "body")
        if name not in _VOID and not m["attributes"].endswith("/"):
            path.append(path[-1].open(name, m["attributes"]))
            is_open[name] += 1
    add(_BROKEN_OFF.sub("", page[done:]))
    finish()
    return blocks
