"""Parse a web page into a tree of layout elements and text blocks, tolerating malformed HTML."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import xxhash


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag names, grouped by their role in text extraction.
_LAYOUT_TAGS = _name_set(
    "article aside center details dialog div footer form header main menu nav section"
)
_LAYOUT_TAGS_OUTSIDE_ARTICLES = _name_set("dl ol table td th ul")
_PROSE_TAGS = _name_set(
    "address blockquote caption dd dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li"
    " p pre summary tbody tfoot thead tr"
)
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_IGNORED_TAGS = _name_set(
    "audio button canvas datalist object select svg template video"
)
_VOID_TAGS = _name_set(
    "area base body br col embed head hr html img input link meta source track wbr"
)
_BLOCK_TAGS = _LAYOUT_TAGS | _LAYOUT_TAGS_OUTSIDE_ARTICLES | _PROSE_TAGS | {"hr"}

# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th tr"),
    "th": _name_set("td th tr"),
    "tr": _name_set("tr"),
    "p": _BLOCK_TAGS,
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_END_TAGS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A layout element. Elements at the same position across a site's pages share a `path` hash.

    `names` holds the tokens of its class, id and role attributes. `blocks` and `linked` (the number
    of link text characters) exclude text in nested layout elements. `article` is the tag of the
    nearest enclosing `article` or `main` element, if any.
    """

    path: int
    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = None
    article: str = ""
    has_title: bool = False
    linked: int = 0
    blocks: list[str] = field(default_factory=list)
    child_labels: dict[str, int] = field(default_factory=dict)

    def lineage(self) -> Iterator["Element"]:
        """Yield this element followed by its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


class Page:
    """A parsed page. `elements` lists parents before children; `blocks` lists (element, text)."""

    def __init__(self, site_hash: int, html: str, layout_names: frozenset[str]):
        """Parse `html`, treating block elements with a name in `layout_names` as layout too."""
        self.elements = [Element(site_hash, "body")]
        self.blocks: list[tuple[Element, str]] = []
        self._set_apart, self._current = layout_names, self.elements[0]
        self._open: list[tuple[str, Element, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._hidden = self._in_link = False
        for text, is_end, tag, attributes in _tokenize_html(html):
            if text and not self._hidden:
                self._pieces.append(unescape(text))
                if self._in_link:
                    self._current.linked += len(self._pieces[-1].strip())
            if is_end:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open and tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[-1][0], ()
            ):
                self._pop()
        if tag in _VOID_TAGS or attributes.endswith("/") and tag in _IGNORED_TAGS:
            self._pieces.append(" " if tag == "br" else "")
            return
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        names, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        is_hidden = is_hidden or tag in _IGNORED_TAGS
        is_layout = (
            tag in _LAYOUT_TAGS
            or tag in _LAYOUT_TAGS_OUTSIDE_ARTICLES
            and not self._current.article
            or tag in _BLOCK_TAGS
            and not self._set_apart.isdisjoint(names)
        )
        if tag in _BLOCK_TAGS or is_hidden or self._hidden:
            self._open.append((tag, self._current, self._hidden))
            self._open_tags[tag] += 1
            self._hidden |= is_hidden
        if is_layout and not self._hidden:
            self._descend(tag, names)
        self._current.has_title |= tag == "h1"

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag == "a" or tag in _LAYOUT_TAGS or tag in _LAYOUT_TAGS_OUTSIDE_ARTICLES:
            self._in_link = False
        while self._open_tags[tag] and self._pop() != tag:
            continue

    def _pop(self) -> str:
        tag, parent, self._hidden = self._open.pop()
        self._open_tags[tag] -= 1
        if parent is not self._current:
            self._end_block()
            self._current = parent
        return tag

    def _descend(self, tag: str, names: tuple[str, ...]) -> None:
        parent = self._current
        label = ".".join([tag, *names[:2]])
        parent.child_labels[label] = ordinal = parent.child_labels.get(label, 0) + 1
        path = text_hash(f"{label} {ordinal}", parent.path)
        article = tag if tag in ("article", "main") else parent.article
        self._current = Element(path, tag, names, parent, article)
        self.elements.append(self._current)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._current.blocks.append(text)
                self.blocks.append((self._current, text))
            self._pieces.clear()


def text_hash(text: str, seed: int = 0) -> int:
    """Return a hash of `text` that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text, seed) >> 1


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, name, attributes) per tag; comments have an empty name."""
    position = 0
    while markup := _MARKUP.search(html, position):
        text, (slash, tag, attributes) = html[position : markup.start()], markup.groups(
            ""
        )
        tag, position = tag.lower(), markup.end()
        if tag in _RAW_TEXT_TAGS and not slash:
            if not attributes.endswith("/"):
                position = _END_TAGS[tag].search(html, position).start()
            tag = ""
        yield text, bool(slash), tag, attributes
    yield html[position:], False, "", ""


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's lowercase class, id and role tokens, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return tuple(map(str.lower, _NAME_PART.findall(raw_names))), is_hidden
