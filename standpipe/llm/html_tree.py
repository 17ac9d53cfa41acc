"""A lenient HTML parser that builds an element tree and infers omitted tags."""

import re
from collections import defaultdict
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("ul ol menu dir")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("thead tbody tfoot")
BLOCK_TAGS = HEADING_TAGS | LIST_TAGS
BLOCK_TAGS |= _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset"
)
BLOCK_TAGS |= _tag_set(
    "figcaption figure footer form header hgroup hr legend li listing main nav p pre"
)
BLOCK_TAGS |= _tag_set("search section summary table xmp")
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption"}
# Scope boundaries: an end tag inside one of these cannot close an element outside it.
_SCOPE_TAGS = CELL_TAGS | _tag_set("caption object table template")
_TABLE_SCOPE_TAGS = _tag_set("table template")
_INLINE_SCOPE_TAGS = _SCOPE_TAGS | BLOCK_TAGS
# Inline elements whose end tag does not close a nested block element.
_PHRASING_TAGS = _tag_set(
    "abbr b big cite code em font i q s small span strong sub sup tt u"
)
# These elements are implicit in every page, so explicit tags only contribute attributes.
_DOCUMENT_STRUCTURE_TAGS = _tag_set("html head body")

# Maps a start tag to pairs of (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {tag: [({"p"}, _SCOPE_TAGS | {"button"})] for tag in BLOCK_TAGS}
_IMPLIED_END_TAGS["li"].append(({"li"}, _SCOPE_TAGS | LIST_TAGS))
_IMPLIED_END_TAGS["dd"] = _IMPLIED_END_TAGS["dt"] = [
    *_IMPLIED_END_TAGS["dd"],
    ({"dd", "dt"}, _SCOPE_TAGS | {"dl"}),
]
_IMPLIED_END_TAGS["table"].append(({"table"}, _SCOPE_TAGS))
_IMPLIED_END_TAGS |= dict.fromkeys(
    HEADING_TAGS, [*_IMPLIED_END_TAGS["p"], (HEADING_TAGS, _INLINE_SCOPE_TAGS)]
)
_IMPLIED_END_TAGS |= dict.fromkeys(
    CELL_TAGS, [(CELL_TAGS | {"caption"}, _TABLE_SCOPE_TAGS)]
)
_IMPLIED_END_TAGS["tr"] = [({"tr", "caption"}, _TABLE_SCOPE_TAGS)]
_IMPLIED_END_TAGS |= dict.fromkeys(
    ROW_GROUP_TAGS, [*_IMPLIED_END_TAGS["tr"], (ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS)]
)
_IMPLIED_END_TAGS |= {
    tag: [({tag}, _INLINE_SCOPE_TAGS)] for tag in ("a", "button", "option")
}
_IMPLIED_END_TAGS["optgroup"] = [
    *_IMPLIED_END_TAGS["option"],
    ({"optgroup"}, _INLINE_SCOPE_TAGS),
]
_IMPLIED_END_TAGS["rt"] = _IMPLIED_END_TAGS["rp"] = [
    ({"rt", "rp"}, _INLINE_SCOPE_TAGS | {"ruby"})
]

_MARKUP = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
        | !-- (?: -?> | .*? (?: --!?> | \Z ) )
        | [!?/] [^>]*+ >?
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT_TAGS
}
# Truncate to 8 digits, more than any code point needs; Python rejects integers with thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with its tag, raw attribute string (`written`), and child elements and text."""

    __slots__ = ("tag", "written", "children")

    def __init__(self, tag: str, raw_attrs: str = ""):
        self.tag = tag
        self.written = raw_attrs
        self.children = []

    def attribute(self, name: str) -> str | None:
        """Return an attribute's value, an empty string if it has no value, or None if it is absent."""
        if name in self.written.lower():
            for attr_name, *values in _ATTRIBUTE.findall(self.written):
                if attr_name.lower() == name:
                    return "".join(values)
        return None


def parse(html: str) -> tuple[Element, str | None, str]:
    """Parse any string as HTML in linear time, returning the root element, title and embedded CSS."""
    builder = _TreeBuilder()
    title = None
    style_sheets = []
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            builder.open[-1].children.append(
                _decode_entities(html[pos : match.start()])
            )
        pos = match.end()
        closing_slash, name, raw_attrs = match.groups()
        if not name:
            continue
        if (tag := name.lower()) in _DOCUMENT_STRUCTURE_TAGS:
            if (
                not closing_slash
                and (element := builder.frame.get(tag))
                and not element.written
            ):
                element.written = raw_attrs
        elif closing_slash:
            builder.end(tag)
        elif builder.start(tag, raw_attrs) and tag in _RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            text = html[pos : end_match.start() if end_match else None]
            pos += len(text)
            text = _decode_entities(text) if tag in ("title", "textarea") else text
            builder.open[-1].children.append(text)
            if tag == "title" and title is None and not builder.depths["svg"]:
                title = " ".join(text.split())
            elif tag == "style" and not builder.depths["template"]:
                media = (builder.open[-1].attribute("media") or "all").lower()
                style_sheets.append(
                    text if media in ("all", "screen") else f"@media {{{text}}}"
                )
    builder.open[-1].children.append(_decode_entities(html[pos:]))
    return builder.frame["html"], title, "\n".join(style_sheets)


def _decode_entities(text: str) -> str:
    return unescape(
        _NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
    )


class _TreeBuilder:
    """Builds the element tree using a stack of `open` elements.

    `depths` indexes stack positions by tag, so lookups never scan the stack. An element closed out
    of order leaves a None placeholder.
    """

    def __init__(self):
        self.frame = {"html": Element("html"), "body": Element("body")}
        self.frame["html"].children.append(self.frame["body"])
        self.open: list[Element | None] = [self.frame["body"]]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def start(self, tag: str, raw_attrs: str = "") -> bool:
        """Apply any implied end tags, then add the element. Return True if it remains open."""
        if tag in _TABLE_PART_TAGS and not self.depths["table"]:
            return False
        for tags, scope_tags in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(tags, scope_tags)
        if tag in CELL_TAGS and not self._depth_of({"tr"}, _TABLE_SCOPE_TAGS):
            self.start("tr")
        element = Element(tag, raw_attrs)
        self.open[-1].children.append(element)
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and self._is_foreign(tag)):
            return False
        self.depths[tag].append(len(self.open))
        self.open.append(element)
        return True

    def end(self, tag: str) -> None:
        """Close the innermost matching element and any elements still open inside it."""
        if self.open[-1].tag == tag:
            self._cut_to(len(self.open) - 1)
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close({tag}, _TABLE_SCOPE_TAGS)
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE_TAGS)
        elif tag in _PHRASING_TAGS:
            self._end_phrase(tag)
        elif (
            not self._close({tag}, _SCOPE_TAGS)
            and tag in ("p", "br")
            and self.start(tag)
        ):
            self.end(tag)

    def _end_phrase(self, tag: str) -> None:
        if not self._close({tag}, _INLINE_SCOPE_TAGS) and self._depth_of(
            {tag}, _SCOPE_TAGS
        ):
            self.open[self.depths[tag].pop()] = None

    def _is_foreign(self, tag: str) -> bool:
        return any(tag == root or self.depths[root] for root in ("svg", "math"))

    def _depth_of(self, tags: set[str], scope_tags: set[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is in scope."""
        depth = self._innermost(tags)
        return (
            0
            if 0 < depth < len(self.open) - 1 and self._innermost(scope_tags) > depth
            else depth
        )

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (tag_depths[-1] for tag_depths in map(self.depths.get, tags) if tag_depths),
            default=0,
        )

    def _close(self, tags: set[str], scope_tags: set[str]) -> bool:
        if depth := self._depth_of(tags, scope_tags):
            self._cut_to(depth)
        return depth > 0

    def _cut_to(self, depth: int) -> None:
        while len(self.open) > depth or self.open[-1] is None:
            if element := self.open.pop():
                self.depths[element.tag].pop()
