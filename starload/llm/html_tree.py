"""Reading HTML pages into block elements and the text between them."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

RAW = "script|style|noscript|template|textarea|svg|iframe|select|object|canvas"
# Possessive groups: a broken tag is passed over in one go instead of being tried in many ways.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    rf"|<({RAW})\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?+)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-z][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE_TOKENS = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
TOKEN_PARTS = re.compile(r"[a-z]+", re.I)

INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link"
    " q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr"
    " math mfrac mfenced mi mn mo mover mrow mspace msqrt mstyle msub msubsup msup mtext munder semantics".split()
)
VOID = set("area base col embed hr param track".split())
# Elements that may stand in the head; any other one, and text outside the title, ends it.
HEAD = set("base basefont bgsound head html link meta noframes title".split())
# Elements that end where one of the same kind begins, and elements that end at any block.
CLOSED_BY_OWN_KIND = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
CLOSED_BY_BLOCK = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass
class Node:
    """A block element, or a run of text directly inside one (tag "text")."""

    tag: str
    parent: int
    tokens: frozenset = frozenset()
    text: str = ""
    linked: int = 0
    chunks: list = field(default_factory=list)


def parse(html: str | None) -> list[Node]:
    """The page's nodes in order, parents before children; the first is the page itself.

    Scripts, styles, comments and the head's contents are left out.  A text's references are
    decoded and its white space is single spaces.  Unclosed and stray tags do no harm.
    """
    nodes, path, run, in_link, in_head, in_title = [Node("page", -1)], [0], None, False, False, False

    def close(tag: str) -> None:
        if any(nodes[i].tag == tag for i in path[1:]):
            while nodes[path.pop()].tag != tag:
                pass

    def end_head() -> None:
        nonlocal in_head
        if in_head and not in_title:
            in_head = False
            close("head")

    def add(chunk: str) -> None:
        nonlocal run
        if in_head and chunk.strip():
            end_head()
        if chunk and not in_head:
            if run is None:
                run = Node("text", path[-1])
            run.chunks.append(chunk)
            run.linked += len(chunk) * in_link

    def end_run() -> None:
        nonlocal run
        if run is not None:
            run.text = " ".join(unescape("".join(run.chunks)).split())
            run.chunks = []
            if run.text:
                run.linked = min(run.linked, len(run.text))
                nodes.append(run)
            run = None

    html, at = html or "", 0
    for m in TOKEN.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if not m[2] and tag not in HEAD:
            end_head()
        if tag in INLINE:
            if tag == "a":
                in_link = not m[2]
            elif tag == "br":
                add(" ")
            continue
        if tag in ("head", "body"):
            in_head, in_title = tag == "head" and not m[2], False
        elif tag == "title":
            in_title = in_head and not m[2]
        end_run()
        in_link = False
        if m[2]:
            close(tag)
            continue
        if len(path) > 1 and (nodes[path[-1]].tag in CLOSED_BY_BLOCK or nodes[path[-1]].tag in CLOSED_BY_OWN_KIND.get(tag, "").split()):
            path.pop()
        found = " ".join("".join(v) for v in ATTRIBUTE_TOKENS.findall(m[4]))
        nodes.append(Node(tag, path[-1], frozenset(t.lower() for t in TOKEN_PARTS.findall(found))))
        if tag not in VOID and not m[4].endswith("/"):
            path.append(len(nodes) - 1)
    add(html[at:])
    end_run()
    return nodes
