"""Parse an HTML page into leaf text blocks and extract features for classifying them."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

# Elements that start and end a block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Start tags and the open elements they implicitly close, as in `<li>one<li>two`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements are classified by tag or by a keyword in their class, id or role. The first matching kind
# takes precedence. "furniture" is boilerplate such as navigation, ads and footers.
_KIND_TAGS = {
    "furniture": "aside dialog footer form menu nav",
    "header": "header",
    "article": "article",
    "main": "main",
}
_KIND_KEYWORDS = {
    "furniture": """ad ads adsense advert advertisement advertising alert banner breadcrumb
        breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie
        cookies copyright disclaimer discussion disqus foot footer gdpr legal login menu modal nav
        navbar navigation newsletter notice pager pagination popup promo recommended related replies
        reply respond responses share sharing side sidebar signup social sponsor sponsored subscribe
        toolbar widget""",
    "header": "head header masthead topbar",
    "article": "article entry post story",
    "main": "content main",
}
_KINDS = {
    kind: (set(tags.split()), set(_KIND_KEYWORDS[kind].split()))
    for kind, tags in _KIND_TAGS.items()
}
_BOILERPLATE_KINDS = ("furniture", "header")

# Weight applied to text near a title when locating the main content subtree.
_TITLE_BONUS = 5

# Class names like `has-sidebar` describe the surroundings or topic of an element, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


class _Element:
    """An HTML element with its inherited state and non-link text length (`prose`)."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "_Element | None"
    ):
        self.tag = tag
        self.parent = parent
        self.kind = _classify_element(tag, attributes)
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.is_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.is_link
        )
        self.is_unseen = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
            or bool(parent and parent.is_unseen)
        )
        self.prose = 0
        self.holds_main = tag == "main"
        self.holds_title = tag == "h1"
        self.ancestry: frozenset[str] = frozenset()

    def lineage(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class _Leaf:
    """A run of text, the element containing most of it, and the `container` enclosing its block."""

    def __init__(self, text: str, fragments: list[tuple[str, _Element]]):
        fragment_lengths = [(len(data.strip()), element) for data, element in fragments]
        link_length = sum(
            length for length, element in fragment_lengths if element.is_link
        )
        self.text = text
        self.link_share = min(link_length / len(text), 1)
        self.prose = len(text) * (1 - self.link_share)
        self.element = max(fragment_lengths, key=lambda pair: pair[0])[1]
        block = self.element.block
        self.container = (block.parent or block).block
        self.is_title = block.tag == "h1"


def _classify_element(tag: str, attributes: dict[str, str | None]) -> str | None:
    tokens = ()
    if attributes and tag not in ("html", "body"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        tokens = [
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
            )
        ]
    for kind, (tags, keywords) in _KINDS.items():
        if tag in tags or not keywords.isdisjoint(tokens):
            return kind
    return None


class _BlockParser(HTMLParser):
    """Collects the runs of text between block tags. Unclosed and unmatched tags are tolerated."""

    def __init__(self):
        super().__init__()
        self.current = _Element("document", {}, None)
        self.elements = [self.current]
        self.open_tags = Counter()
        self.fragments: list[tuple[str, _Element]] = []
        self.leaves: list[_Leaf] = []

    def _close(self, element: _Element) -> None:
        while self.current is not element.parent:
            if self.current.tag in _BLOCK_TAGS and not self.current.is_unseen:
                self.end_block()
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def end_block(self) -> None:
        fragments, self.fragments = self.fragments, []
        if text := " ".join("".join(data for data, _ in fragments).split()):
            self.leaves.append(_Leaf(text, fragments))

    def handle_starttag(self, tag, attrs):
        if (
            tag in _BLOCK_TAGS
            and self.current.is_unseen == self.current.block.is_unseen
        ):
            self.end_block()
            while self.current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self.current.block)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self.current = _Element(tag, dict(attrs), self.current)
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        if self.open_tags[tag]:
            element = self.current
            while element.tag != tag:
                element = element.parent
            self._close(element)
        elif tag in _BLOCK_TAGS:
            self.end_block()

    def handle_data(self, data):
        if not self.current.is_unseen:
            self.fragments.append((data, self.current))

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)


@dataclass(frozen=True)
class Block:
    """A run of text between block tags, and its features."""

    text: str
    features: frozenset[str]


def _annotate_ancestors(elements: list[_Element], leaves: list[_Leaf]) -> None:
    """Annotate each element with its own tag and kind and those of its ancestors."""
    for leaf in leaves:
        leaf.element.prose += leaf.prose
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
        element.parent.holds_main |= element.holds_main
        element.parent.holds_title |= element.holds_title

    has_lead_article = any(
        element.tag == "article" and element.holds_title for element in elements
    )
    for element in elements[1:]:
        kind = element.kind
        has_most_text = 2 * element.prose > elements[0].prose
        if element.tag == "article" and has_lead_article and not element.holds_title:
            # If one article contains the title, treat the other articles as teasers or comments.
            kind = "furniture"
        elif kind in _BOILERPLATE_KINDS and (
            element.holds_main or element.holds_title and has_most_text
        ):
            # A form or sidebar layout that wraps the whole page is not a boilerplate signal.
            kind = None
        own_features = [f"under={element.tag}"] * (element.tag in _BLOCK_TAGS) + [
            f"in={kind}"
        ] * bool(kind)
        element.ancestry = element.parent.ancestry.union(own_features)


def _collect_subtrees(
    elements: list[_Element], roots: Iterable[_Element]
) -> set[_Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _find_content_subtree(
    elements: list[_Element], leaves: list[_Leaf]
) -> set[_Element]:
    """Return the smallest subtree covering the main text container and its preceding title."""
    titles = [leaf for leaf in leaves if leaf.is_title]
    near_title = _collect_subtrees(elements, (title.container for title in titles))
    container_scores = Counter()
    for leaf in leaves:
        weight = (
            0 if leaf.is_title else _TITLE_BONUS if leaf.container in near_title else 1
        )
        container_scores[leaf.container] += weight * leaf.prose
    root = max(container_scores, key=container_scores.get, default=elements[0])

    num_link_blocks = 0
    for leaf in reversed(
        list(takewhile(lambda leaf: leaf.container is not root, leaves))
    ):
        num_link_blocks += leaf.link_share > 0.5
        if root.holds_title or num_link_blocks > 1:
            break
        if leaf.is_title:
            title_ancestors = set(leaf.element.lineage())
            root = next(
                element for element in root.lineage() if element in title_ancestors
            )
    while root.tag == "section":
        root = root.parent
    return _collect_subtrees(elements, [root])


def _assign_regions(leaves: list[_Leaf], landmarks: set[str]) -> list[str]:
    """Assign each leaf a page region based only on its markup and the page's landmarks."""
    regions = []
    for leaf in reversed(leaves):
        ancestry = leaf.element.ancestry
        if "in=furniture" in ancestry:
            region = "furniture"
        elif "in=header" in ancestry:
            region = (
                "headline" if leaf.is_title and landmarks & ancestry else "furniture"
            )
        elif "in=article" in ancestry:
            region = "article"
        elif leaf.is_title and regions[-1:] == ["article"]:
            region = "headline"
        else:
            region = "unmarked" if landmarks <= ancestry else "outside"
        regions.append(region)
    return regions[::-1]


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # The appended comment and its quotes close any tag or comment left open by a truncated page.
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html) + "<!--\"'-->"
    )
    parser.close()
    parser.end_block()

    _annotate_ancestors(parser.elements, parser.leaves)
    boilerplate_features = {f"in={kind}" for kind in _BOILERPLATE_KINDS}
    content_leaves = [
        leaf
        for leaf in parser.leaves
        if boilerplate_features.isdisjoint(leaf.element.ancestry)
    ]
    landmarks = {"in=article", "in=main"} & set().union(
        *(leaf.element.ancestry for leaf in content_leaves)
    )
    content_subtree = _find_content_subtree(parser.elements, content_leaves)

    blocks = []
    for leaf, region in zip(parser.leaves, _assign_regions(parser.leaves, landmarks)):
        base_features = [
            f"tag={leaf.element.block.tag}",
            f"words={min((leaf.text.count(' ') + 1).bit_length(), 7)}",
            f"links={round(3 * leaf.link_share)}",
            f"sentence={leaf.text[-1] in '.!?。'}",
            f"copyright={'©' in leaf.text}",
            f"core={leaf.element in content_subtree}",
        ]
        # Cross features with the region: their meaning can differ in articles and unmarked pages.
        region_features = [
            f"region={region}",
            *(f"{region}:{feature}" for feature in base_features),
        ]
        blocks.append(Block(leaf.text, leaf.element.ancestry.union(region_features)))
    return blocks
