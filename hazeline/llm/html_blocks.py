"""Split a web page into leaf text blocks, with features from their ancestors and their text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by parsing and layout behaviour.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture"
    " q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|noframes|iframe|template|svg|select"
)
_SECTIONING_FEATURES = {
    f"in:{tag}" for tag in "article aside dialog footer header main nav".split()
}

# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLICITLY_CLOSED_BY = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "meta": set(),
    "link": set(),
}
_CLOSED_BY_ANY_BLOCK = {"p", "head"}

# Every alternative consumes unclosed markup to the end of the page, which avoids rescanning it.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<svg\b[^<>]*/>"
    rf"|<({_HIDDEN_TAGS_PATTERN})(?![^\s/>]){_ATTRIBUTES}.*?(?:</\1(?![^\s/>])[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """The text between two block-level tags, and its feature names."""

    text: str
    features: frozenset[str]


def extract_leaf_blocks(
    page: str, known_features: frozenset[str] | None = None
) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace normalised.

    Scripts, styles, comments and other non-rendered content are skipped. Like a browser, the parser
    accepts any string. If ``known_features`` is given, ancestor features are restricted to it.
    """
    tree = _ElementTree()
    raw_blocks = list(tree.cut(page))
    _strip_wrapper_features(tree.elements)
    _propagate_features(tree.elements, known_features and known_features | {"in:a"})
    return [
        block
        for runs, parent_tag in raw_blocks
        if (block := _build_block(runs, parent_tag))
    ]


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element with its ``own`` features, text ``size`` and an h1 flag (``headed``).

    ``lineage`` also includes the features of its ancestors. ``nearest`` repeats those of the
    innermost container, so that an advert inside an article can outweigh its surrounding context.
    """

    name: str
    parent: _Element | None
    own: set[str]
    size: int = 0
    headed: bool = False
    lineage: frozenset[str] = frozenset()
    nearest: frozenset[str] = frozenset()


_TextRun = tuple[str, _Element]


class _ElementTree:
    """Parser state: the page's elements, parents before children, and the open element stack."""

    def __init__(self) -> None:
        self.elements = [_Element("", None, set())]
        self.open = self.elements.copy()
        self.open_blocks = [""]
        self.depths: Counter[str] = Counter()

    def cut(self, page: str) -> Iterator[tuple[list[_TextRun], str]]:
        """Yield the text runs between block-level tags, with the enclosing block's tag name."""
        runs: list[_TextRun] = []
        tokens = iter([*_MARKUP.split(page), None, "/", "html", ""])
        for text, _, closing, tag, attributes in zip(*[tokens] * 5):
            if text:
                runs.append((_decode_entities(text), self.open[-1]))
                self.open[-1].size += len(text.strip())
            if not tag:
                continue
            name = tag.lower()
            if name == "br":
                runs.append((" ", self.open[-1]))
            elif runs and name not in _INLINE_TAGS:
                yield runs, self.open_blocks[-1]
                runs = []
            if closing:
                self._close(name)
            else:
                self._start(name, attributes)

    def _start(self, name: str, attributes: str) -> None:
        if name not in _INLINE_TAGS:
            while self.open_blocks[-1] in _IMPLICITLY_CLOSED_BY.get(
                name, _CLOSED_BY_ANY_BLOCK
            ):
                self._close(self.open_blocks[-1])
        if name in _VOID_TAGS:
            return
        features = {f"in:{name}"}
        for value in _NAMING_ATTRIBUTE.findall(attributes):
            features.update(
                f"named:{word.lower().rstrip('s')}"
                for word in _NAME_WORD.findall(value)
            )
        self.elements.append(
            _Element(name, self.open[-1], features, headed=name == "h1")
        )
        self.open.append(self.elements[-1])
        self.depths[name] += 1
        if name not in _INLINE_TAGS:
            self.open_blocks.append(name)

    def _close(self, name: str) -> None:
        target_depth = max(self.depths[name] - 1, 0)
        while self.depths[name] > target_depth:
            closed_tag = self.open.pop().name
            self.depths[closed_tag] -= 1
            if closed_tag not in _INLINE_TAGS:
                self.open_blocks.pop()


def _strip_wrapper_features(elements: list[_Element]) -> None:
    """Remove all features except sectioning tags from page-level wrapper elements.

    These describe the page rather than a block: ``<body class="has-sidebar">`` is not a sidebar,
    and a form around the whole page is not an input form. Wrappers are html, body, any element with
    an h1 and all the text, the largest ``main`` and its ancestors, and the largest article with an
    h1 and its ancestors.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.size += element.size
        element.parent.headed |= element.headed
    wrappers = [
        e
        for e in descendants
        if e.name in ("html", "body") or (e.headed and e.size == root.size)
    ]
    mains = [e for e in descendants if e.name == "main"]
    articles = [e for e in descendants if e.name == "article" and e.headed]
    for landmarks in (mains, articles):
        container = max(landmarks, key=lambda element: element.size, default=root)
        while container is not root:
            wrappers.append(container)
            container = container.parent
    for wrapper in wrappers:
        wrapper.own &= _SECTIONING_FEATURES


def _propagate_features(
    elements: list[_Element], known_features: frozenset[str] | None
) -> None:
    for element in elements[1:]:
        features, parent = (
            element.own if known_features is None else element.own & known_features
        ), element.parent
        element.lineage = (
            parent.lineage if features <= parent.lineage else parent.lineage | features
        )
        container_features = [
            name
            for name in features
            if name in _SECTIONING_FEATURES or name.startswith("named:")
        ]
        if container_features and element.name not in _INLINE_TAGS:
            element.nearest = frozenset(
                f"nearest-{name}" for name in container_features
            )
        else:
            element.nearest = parent.nearest


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits. Truncating to eight keeps them out of range.
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _build_block(runs: list[_TextRun], parent_tag: str) -> Block | None:
    words = "".join([text for text, _ in runs]).split()
    if not words:
        return None
    nonblank_runs = [run for run in runs if not run[0].isspace()]
    link_chars = sum(
        len(text) for text, element in nonblank_runs if "in:a" in element.lineage
    )
    text = " ".join(words)
    block_features = {
        f"parent:{parent_tag}",
        f"words:{min(len(words).bit_length(), 7)}",
        f"linked:{min(4 * link_chars // len(text), 3)}",
        f"sentence:{text[-1] in '.!?…。'}",
        f"capital:{text[0].isupper()}",
        f"copyright:{'©' in text}",
    }
    containers = [element for _, element in nonblank_runs]
    lineage = frozenset.intersection(*(element.lineage for element in containers))
    nearest = frozenset.intersection(*(element.nearest for element in containers))
    return Block(text, lineage.union(nearest, block_features))
