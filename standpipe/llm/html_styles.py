"""Determine which elements are hidden by a page's own style sheets.

Supports type, class and ID selectors, with descendant and child combinators. A rule that depends on
siblings, attributes, pseudo-classes or media queries can show an element but never hide one, so
text is kept when its visibility is uncertain.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from standpipe.llm.html_tree import Element

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_SELECTOR_PART = re.compile(
    r"(?P<name>[.#]?(?:[\w-]|\\.)++)"
    r"|(?P<comma>\s*+,\s*+)"
    r"|(?P<combinator>[\s>+~]++)"
    r"|(?P<condition>\[[^\]]*+\]?|\([^)]*+\)?|:[\w-]*+|[^*])"
)
_HIDDEN_VALUES = ("none", "hidden", "collapse")

# A compound selector: whether it follows a child combinator, and its tag, class and ID names.
_SelectorStep = tuple[bool, list[str]]


class SelectorMatches(NamedTuple):
    """IDs of the selector prefixes matched by an element (`own`) or it and its ancestors (`lineage`)."""

    own: frozenset[int] = frozenset()
    lineage: frozenset[int] = frozenset([0])


class StyleSheet:
    """The CSS rules that set `display` or `visibility`.

    Each selector prefix has an integer ID, with 0 for the empty prefix. An element's matches are
    derived from its parent's, so ancestors are never revisited.
    """

    def __init__(self, css: str):
        # Transitions from one prefix to a longer one, indexed by the last name in the step.
        self._steps: dict[str, dict[tuple[int, bool, frozenset[str]], int]] = (
            defaultdict(dict)
        )
        # The (precedence, value) of the winning declaration, by prefix ID and property.
        self._declared: list[dict[str, tuple]] = [{}]
        self.hides_any = False
        for order, (selectors, declarations, is_nested) in enumerate(_parse_rules(css)):
            properties = {
                prop: rest for prop, *rest in _DECLARATION.findall(declarations.lower())
            }
            for prop, (value, important) in properties.items():
                for steps, specificity, is_supported in _parse_selectors(selectors):
                    if value not in _HIDDEN_VALUES or (is_supported and not is_nested):
                        declaration = (bool(important), specificity, order), value
                        self._add(steps, prop, declaration)
                        self.hides_any |= value in _HIDDEN_VALUES

    def apply(
        self, element: Element, parent: SelectorMatches
    ) -> tuple[dict[str, str], SelectorMatches]:
        """Return the element's cascaded property values and its selector matches."""
        names = {"*", element.tag, f"#{element.attribute('id') or ''}"}
        names.update(f".{name}" for name in (element.attribute("class") or "").split())
        own = frozenset(
            prefix_id
            for name in names
            for (prev_id, is_child, required_names), prefix_id in self._steps.get(
                name, {}
            ).items()
            if prev_id in (parent.own if is_child else parent.lineage)
            and required_names <= names
        )
        by_precedence = sorted(
            entry for prefix_id in own for entry in self._declared[prefix_id].items()
        )
        lineage = parent.lineage if own <= parent.lineage else parent.lineage | own
        return {prop: value for prop, (_, value) in by_precedence}, SelectorMatches(
            own, lineage
        )

    def _add(self, steps: list[_SelectorStep], prop: str, declaration: tuple) -> None:
        prefix_id = 0
        for is_child, names in steps:
            step = prefix_id, is_child, frozenset(names)
            prefix_id = self._steps[names[-1]].setdefault(step, len(self._declared))
            if prefix_id == len(self._declared):
                self._declared.append({})
        declarations = self._declared[prefix_id]
        declarations[prop] = max(declarations.get(prop, ()), declaration)


def _parse_rules(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its declarations and whether it is nested in another block."""
    block_stack = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", css)):
        declarations, _, selectors = (
            text.rpartition(";") if brace == "{" else (text, "", "")
        )
        if block_stack:
            yield block_stack[-1], declarations, len(block_stack) > 1
        if brace == "{":
            block_stack.append(selectors.strip())
        elif block_stack:
            block_stack.pop()


def _parse_selectors(
    selectors: str,
) -> Iterator[tuple[list[_SelectorStep], tuple[int, int, int], bool]]:
    """Yield each selector's supported steps, its specificity and whether it is fully supported."""
    tokens = _SELECTOR_PART.finditer(selectors)
    for is_comma, selector in groupby(tokens, lambda token: token.lastgroup == "comma"):
        if is_comma:
            continue
        steps = [(False, ["*"])]
        specificity = [0, 0, 0]
        is_supported = True
        for token in selector:
            if token.lastgroup == "condition":
                specificity[1] += 1
                is_supported = False
            elif token.lastgroup == "combinator":
                if token[0].strip() in ("", ">"):
                    steps.append((">" in token[0], ["*"]))
                else:
                    steps, is_supported = [(False, ["*"])], False
            elif (name := token[0].replace("\\", "")).startswith(("#", ".")):
                steps[-1][1].append(name)
                specificity["#.".index(name[0])] += 1
            else:
                steps[-1][1].append(name.lower())
                specificity[2] += 1
        yield steps, tuple(specificity), is_supported
