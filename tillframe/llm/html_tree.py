"""Parse real-world HTML into an element tree, inferring the tags that authors may omit."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements nested any deeper are attached at this depth, as in browsers. Their text is preserved.
MAX_DEPTH = 150

# Element categories, named as in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(["td", "th"])
ROW_GROUP_TAGS = frozenset(["thead", "tbody", "tfoot"])
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header
    hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
    )
)
# Scope boundaries: a tag inside one of these cannot close an element outside it.
SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}
TABLE_SCOPE_TAGS = frozenset(["table", "template"])
INLINE_SCOPE_TAGS = SCOPE_TAGS | BLOCK_TAGS

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
IMPLIED_END_TAGS = {
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "a": ({"a"}, INLINE_SCOPE_TAGS),
    "option": ({"option"}, SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup"}, SCOPE_TAGS | {"select"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, INLINE_SCOPE_TAGS)),
}
# Maps a table part to its valid parents and the parent to insert if none of them is open.
TABLE_PARENTS = {
    "td": ({"tr"}, "tr"),
    "th": ({"tr"}, "tr"),
    "tr": (ROW_GROUP_TAGS, "tbody"),
}

# Matches a tag, comment or declaration. Each branch also accepts the end of input, which keeps the search linear.
MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Element:
    """A node in the HTML tree. Its children are elements and decoded text."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    depth: int = 0
    style: dict[str, str] = field(default_factory=dict)


def _decode_entities(text: str) -> str:
    return (
        unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text)) if "&" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(ATTRIBUTE_PATTERN.findall(source))
    }


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("body")]

    def _find(self, tags: set[str], scope_tags: set[str]) -> int:
        """Return the stack depth of the innermost open element in `tags`, or 0 if none is found within scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope_tags:
                break
        return 0

    def _close(self, tags: set[str], scope_tags: set[str]) -> int:
        if depth := self._find(tags, scope_tags):
            del self.open[depth:]
        return depth

    def _enter_table(self, tag: str) -> bool:
        """Make a valid parent for the table part `tag` the innermost open element. Return False outside a table."""
        parents, implied_parent = TABLE_PARENTS.get(tag, ({"table"}, None))
        if depth := self._find(parents, TABLE_SCOPE_TAGS):
            del self.open[depth + 1 :]
            return True
        return implied_parent is not None and self.start(Element(implied_parent))

    def text(self, text: str) -> None:
        if text:
            self.open[-1].children.append(text)

    def start(self, element: Element, self_closing: bool = False) -> bool:
        tag = element.tag
        if tag in ("html", "head", "body") or (
            tag in TABLE_PART_TAGS and not self._enter_table(tag)
        ):
            self.text(" ")
            return False
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        # Misnested end tags close ancestors of open elements, so the tree can be far deeper than this stack.
        while self.open[-1].depth >= MAX_DEPTH:
            self.open.pop()
        element.depth = self.open[-1].depth + 1
        self.open[-1].children.append(element)
        self.open.append(element)
        if tag in VOID_TAGS or (
            self_closing and self._find({"svg", "math"}, BLOCK_TAGS)
        ):
            self.open.pop()
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(Element(tag))
        elif tag == "template":
            self._close({tag}, set())
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, TABLE_SCOPE_TAGS)
        elif tag in BLOCK_TAGS:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE_TAGS
                )
                and tag == "p"
            ):
                self.open[-1].children.append(Element(tag))
        elif not self._close({tag}, INLINE_SCOPE_TAGS) and (
            depth := self._find({tag}, SCOPE_TAGS)
        ):
            # Block elements opened inside an inline element stay open after it closes.
            del self.open[depth]


def parse_html(html: str) -> Element:
    """Parse a page or fragment into a tree. Any string is accepted, and head content simply precedes body content."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := MARKUP_PATTERN.search(html, position):
        builder.text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        slash, tag, attributes = markup.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            tag = tag.lower()
            builder.start(
                Element(tag, _parse_attributes(attributes) if attributes else {}),
                attributes.endswith("/"),
            )
            if tag in RAW_TEXT_TAGS and builder.open[-1].tag == tag:
                raw_text = html[
                    position : RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                ]
                builder.text(
                    _decode_entities(raw_text)
                    if tag in ("title", "textarea")
                    else raw_text
                )
                position += len(raw_text)
    builder.text(_decode_entities(html[position:]))
    return builder.open[0]
