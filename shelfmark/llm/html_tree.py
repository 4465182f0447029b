"""Parse HTML into a tree of blocks, flagging hidden and boilerplate elements."""

import re
from collections import Counter
from html.parser import HTMLParser

# Block-level elements. All others are treated as inline content of the enclosing block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not rendered as page text.
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Tags, ARIA roles and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_IDENTIFIER_TOKEN = re.compile(
    r"[A-Z]?[a-z]+\d*(?![a-z\d])|[A-Z]+\d*(?![a-z\d])|[a-zA-Z\d]+"
)
# Classes such as `has-comments` and `tag-cookies` describe an element's context or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node:
    """A block element, or a leaf with no `tag` that holds the text between two block boundaries."""

    def __init__(self, tag: str | None, parent: "Node | None"):
        self.tag, self.parent = tag, parent
        self.children: list[Node] = []
        self.parts: list[str] = []
        self.furniture = self.unseen = False
        self.chars = self.link_chars = self.tags = self.link_tags = self.own_links = 0
        self.density = self.density_sum = 0.0
        if parent:
            parent.children.append(self)


def parse_blocks(html: str) -> list[Node]:
    """Return the body and its descendants in document order. Handles malformed and arbitrarily nested markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", None)]
        # Stack of open elements: (tag, node that receives its content, text leaf to resume after it closes).
        self._open: list[tuple[str, Node, Node | None]] = [
            ("body", self.nodes[0], None)
        ]
        self._open_tags: Counter[str] = Counter()
        self._leaf: Node | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        self._end_implied(tag)
        is_hidden, is_boilerplate = self._marks(tag, dict(attrs))
        node, saved_leaf = self._open[-1][1], None
        if tag in BLOCK_TAGS or is_hidden or is_boilerplate:
            node = Node(tag, node)
            saved_leaf = None if tag in BLOCK_TAGS else self._leaf
            node.unseen, node.furniture, self._leaf = is_hidden, is_boilerplate, None
            self.nodes.append(node)
        node.own_links += tag == "a"
        self._open.append((tag, node, saved_leaf))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open[-1][1].tag in HEADING_TAGS:
            tag = self._open[-1][1].tag
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self.handle_data(" ")
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node, saved_leaf = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if node is not self._open[-1][1]:
                self._leaf = saved_leaf

    def handle_data(self, data: str) -> None:
        if self._leaf is None:
            if data.isspace():
                return
            self._leaf = Node(None, self._open[-1][1])
            self.nodes.append(self._leaf)
        self._leaf.parts.append(data)
        self._leaf.chars += (chars := len(data.strip()))
        self._leaf.link_chars += chars if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![` up to the next `>` as a comment, as browsers do. The base class may raise on such input."""
        return self.parse_bogus_comment(i, report)

    def _end_implied(self, tag: str) -> None:
        if (tag in BLOCK_TAGS and self._open[-1][1].tag == "p") or tag == "a":
            self.handle_endtag("a" if tag == "a" else "p")
        closable_tags, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in closable_tags):
            nearest = next(
                name
                for name, _, _ in reversed(self._open)
                if name in closable_tags or name in scope_tags
            )
            if nearest in closable_tags:
                self.handle_endtag(nearest)

    def _marks(self, tag: str, attrs: dict[str, str | None]) -> tuple[bool, bool]:
        """Return the element's (hidden, boilerplate) flags. An article's own header is not boilerplate."""
        is_hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
        )
        # Ignore heading ids, which are usually generated from the heading text.
        names = " ".join(
            filter(
                None,
                (attrs.get("class"), None if tag in HEADING_TAGS else attrs.get("id")),
            )
        )
        words = {
            word.lower().rstrip("0123456789")
            for word in _IDENTIFIER_TOKEN.findall(_MODIFIER_CLASS.sub("", names))
        }
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        in_content = self._open_tags["article"] or self._open_tags["main"]
        is_page_header = (
            (tag == "header" or "header" in words)
            and not in_content
            and tag not in HEADING_TAGS
        )
        has_boilerplate_markup = (
            tag in BOILERPLATE_TAGS
            or attrs.get("role") in BOILERPLATE_ROLES
            or is_page_header
        )
        has_keyword = not in_code and not BOILERPLATE_KEYWORDS.isdisjoint(words)
        return (
            is_hidden or bool(_HIDDEN_STYLE.search(attrs.get("style") or "")),
            has_boilerplate_markup or has_keyword,
        )
