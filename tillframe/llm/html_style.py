"""Resolve the CSS properties that affect text visibility and layout from embedded stylesheets and `style` attributes.

Tag, id, class and attribute selectors are supported, with descendant and child combinators. Other selectors never
match. Media queries are evaluated for a desktop screen. External stylesheets are not fetched.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from tillframe.llm.html_tree import Element

SCREEN_PIXELS, PIXELS_PER_EM = 1280, 16

COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
# Captures the text up to the next brace outside a quoted string, and the brace itself.
UP_TO_BRACE_PATTERN = re.compile(
    r"""((?:[^{}"']++|"[^"\n]*+"?|'[^'\n]*+'?)*+)([{}]|\Z)"""
)
DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space|text-align|list-style)(?:-type)?\s*:\s*([a-z-]+)(\s*!\s*important)?"
)
MEDIA_WIDTH_PATTERN = re.compile(
    r"\(\s*(min|max)-width\s*:\s*([0-9]+(?:\.[0-9]+)?)(px|r?em)\s*\)"
)
SELECTOR_PART_PATTERN = re.compile(
    r"""(?P<feature>[.#]?[\w-]++) | \[(?P<attribute>[\w-]++)(?:=["']?(?P<value>[^]"']*+)["']?)?\]
      | (?P<combinator>\s*+>\s*+|\s++) | \*""",
    re.VERBOSE,
)

# The simple selectors that an element matches: "tag", "#id", ".class", "[attribute]" and "[attribute=value]".
Features = frozenset[str]
ROOT_ANCESTOR_FEATURES = (frozenset(["html"]), frozenset(["body"]))


class _Rule(NamedTuple):
    """A CSS rule with a single selector.

    `steps` lists the compound selectors from right to left. Each holds the required features and whether they must
    match the very next element up the path, rather than any ancestor.
    """

    steps: list[tuple[set[str], bool]]
    precedence: tuple[int, ...]
    declarations: list[tuple[str, str, str]]

    def matches(self, path: list[Features]) -> bool:
        depths = [len(path)]
        for required, is_direct in self.steps:
            candidates = (
                [depth - 1 for depth in depths if depth]
                if is_direct
                else range(max(depths))
            )
            if not (
                depths := [depth for depth in candidates if required <= path[depth]]
            ):
                return False
        return True


def _matches_media_condition(condition: str) -> bool:
    if match := MEDIA_WIDTH_PATTERN.fullmatch(condition):
        pixels = float(match[2]) * (1 if match[3] == "px" else PIXELS_PER_EM)
        return pixels <= SCREEN_PIXELS if match[1] == "min" else pixels >= SCREEN_PIXELS
    return condition.removeprefix("only ") in ("all", "screen")


def _is_active_at_rule(prelude: str) -> bool:
    prelude = " ".join(prelude.lower().split())
    if not prelude.startswith("@media"):
        return prelude.startswith("@layer")
    queries = prelude.removeprefix("@media").split(",")
    return any(
        all(map(_matches_media_condition, query.strip().split(" and ")))
        for query in queries
    )


def _iter_active_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and declaration block of each rule that applies to a desktop screen."""
    preludes, active = [], [True]
    for text, brace in UP_TO_BRACE_PATTERN.findall(COMMENT_PATTERN.sub(" ", sheet)):
        if brace == "{":
            preludes.append(text.rpartition(";")[2])
            active.append(active[-1] and _is_active_at_rule(preludes[-1]))
        elif preludes:
            prelude, _ = preludes.pop(), active.pop()
            if active[-1]:
                yield prelude, text


def _steps(selector: str) -> list[tuple[set[str], bool]]:
    """Parse a selector into `_Rule` steps. Return an empty list if the selector is unsupported."""
    compounds, direct_flags, position = [set()], [], 0
    while part := SELECTOR_PART_PATTERN.match(selector, position):
        position = part.end()
        if feature := part["feature"]:
            compounds[-1].add(feature if feature[0] in ".#" else feature.lower())
        elif name := part["attribute"]:
            compounds[-1].add(
                f"[{name.lower()}]"
                if part["value"] is None
                else f"[{name.lower()}={part['value']}]"
            )
        elif part["combinator"]:
            compounds.append(set())
            direct_flags.append(">" in part["combinator"])
    is_supported = 0 < position == len(selector) and selector == selector.strip(">")
    return (
        list(zip(compounds, [*direct_flags, True], strict=True))[::-1]
        if is_supported
        else []
    )


def _iter_stylesheets(element: Element) -> Iterator[str]:
    for child in element.children:
        if isinstance(child, str) or child.tag == "template":
            continue
        if child.tag != "style":
            yield from _iter_stylesheets(child)
        elif _is_active_at_rule(f"@media {child.attributes.get('media') or 'all'}"):
            yield from child.children


def _index_rules_by_feature(root: Element) -> dict[str, list[_Rule]]:
    """Index each rule by one feature its target element requires, preferring an id or class, or by "*" if none."""
    rules = defaultdict(list)
    for order, (selectors, body) in enumerate(
        rule for sheet in _iter_stylesheets(root) for rule in _iter_active_rules(sheet)
    ):
        if not (declarations := DECLARATION_PATTERN.findall(body.lower())):
            continue
        # Commas within parentheses don't separate selectors.
        for selector in re.sub(r"\([^)]*+\)?", "()", selectors).split(","):
            if steps := _steps(selector.strip()):
                prefixes = [feature[0] for required, _ in steps for feature in required]
                precedence = (
                    prefixes.count("#"),
                    prefixes.count(".") + prefixes.count("["),
                    len(prefixes),
                    order,
                )
                rules[min(steps[0][0], default="*")].append(
                    _Rule(steps, precedence, declarations)
                )
    return rules


def _extract_features(element: Element) -> Features:
    attributes = element.attributes
    classes = (f".{name}" for name in attributes.get("class", "").split())
    attr_features = (
        feature
        for name, value in attributes.items()
        for feature in (f"[{name}]", f"[{name}={value}]")
    )
    return frozenset(
        ["*", element.tag, f"#{attributes.get('id', '')}", *classes, *attr_features]
    )


def _apply_cascade(
    parent: Element, path: list[Features], rules: dict[str, list[_Rule]]
) -> None:
    for element in parent.children:
        if isinstance(element, str):
            continue
        path.append(_extract_features(element) if rules else frozenset())
        matched_rules = [
            rule
            for feature in path[-1]
            for rule in rules.get(feature, ())
            if rule.matches(path)
        ]
        if matched_rules or "style" in element.attributes:
            matched_rules.sort(key=lambda rule: rule.precedence)
            declarations = [
                declaration
                for rule in matched_rules
                for declaration in rule.declarations
            ]
            declarations += DECLARATION_PATTERN.findall(
                element.attributes.get("style", "").lower()
            )
            element.style = {name: value for name, value, _ in declarations}
            element.style.update(
                (name, value) for name, value, important in declarations if important
            )
        _apply_cascade(element, path, rules)
        path.pop()


def apply_styles(root: Element) -> None:
    """Set the `style` of every descendant of `root`.

    Precedence, from highest to lowest, is `!important`, inline style, selector specificity, then source order. The body
    itself is never hidden, since pages only hide it until a script reveals it.
    """
    _apply_cascade(root, list(ROOT_ANCESTOR_FEATURES), _index_rules_by_feature(root))
