"""A lenient HTML tokenizer that emits tags and text runs along with their context."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Block-level elements, which delimit blocks of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, which have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "head": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form head header menu nav select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar
    social sponsor sponsored subscribe widget""".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
    |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Skip names such as "has-sidebar", which describe the surrounding layout, not the element itself.
_NAME_WORD = re.compile(r"\b(?:has|with|no|category|tag)[-_]\S*|([a-z]+)")


class TokenContext(NamedTuple):
    """A token's enclosing block, landmark (article or main) and zone (plain, link, boilerplate)."""

    block: str = ""
    landmark: str = ""
    zone: str = "plain"


class Token(NamedTuple):
    """Either a tag, identified by `name`, or a run of decoded `text`."""

    name: str
    text: str
    setting: TokenContext


class _OpenElements:
    """The stack of currently open elements, outermost first."""

    def __init__(self) -> None:
        self.names, self.settings = [""], [TokenContext()]
        self.counts: Counter = Counter()
        self.has_headline = False

    def open(self, name: str, attributes: str) -> TokenContext:
        """Open an element, popping any that it implicitly closes, and return its context."""
        while name in _IMPLICITLY_CLOSED_BY.get(self.settings[-1].block, ()):
            self.close(self.settings[-1].block)
        if name == "h1" and self.counts["article"] and not self.has_headline:
            self._trust_article()
        context = _get_child_context(self.settings[-1], name, attributes)
        if name not in _VOID_TAGS and (name == "a" or not attributes.endswith("/")):
            self.names.append(name)
            self.settings.append(context)
            self.counts[name] += 1
        return context

    def close(self, name: str) -> TokenContext:
        """Close an element and its descendants, if it is open, and return its context."""
        while self.counts[name]:
            closed_name = self.names.pop()
            context = self.settings.pop()
            self.counts[closed_name] -= 1
            if closed_name == name:
                return context
        return self.settings[-1]

    def _trust_article(self) -> None:
        """Mark the first article with an h1 as content, even inside a form or an unclosed menu."""
        self.has_headline = True
        depth = self.names.index("article")
        self.settings[depth:] = [
            TokenContext(context.block, "article") for context in self.settings[depth:]
        ]


def tokenize(html: str) -> list[Token]:
    """Split HTML into tag and text tokens in linear time, skipping comments, scripts and styles."""
    tokens, stack = [], _OpenElements()
    parts = _MARKUP.split(html)
    closing_slashes = parts[2::5]
    tags = parts[3::5]
    attribute_lists = parts[4::5]
    for text, closing_slash, tag, attributes in zip(
        parts[::5], closing_slashes, tags, attribute_lists
    ):
        if text:
            tokens.append(Token("", _decode_entities(text), stack.settings[-1]))
        if tag:
            name = tag.lower()
            context = (
                stack.close(name) if closing_slash else stack.open(name, attributes)
            )
            tokens.append(Token(name, "", context))
    return [*tokens, Token("", _decode_entities(parts[-1]), stack.settings[-1])]


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references: thousands of digits would exceed Python's int conversion limit,
    # and such values are outside the Unicode range anyway.
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _get_child_context(
    parent: TokenContext, name: str, attributes: str
) -> TokenContext:
    """Return the context inside an element. A header within article or main is not boilerplate."""
    block, landmark, zone = parent
    if name in BLOCK_TAGS:
        block = name
    is_boilerplate = name in _BOILERPLATE_TAGS and not (name == "header" and landmark)
    if name in ("html", "body", "main"):
        zone = "plain"
    elif is_boilerplate or (
        attributes and zone != "furniture" and _has_boilerplate_attributes(attributes)
    ):
        zone = "furniture"
    elif name == "a" and zone == "plain":
        zone = "link"
    if name in ("article", "main") and zone != "furniture" and landmark != "article":
        landmark = name
    return TokenContext(block, landmark, zone)


def _has_boilerplate_attributes(attributes: str) -> bool:
    """Return whether the attributes hide an element or mark it as boilerplate."""
    for key, value in _ATTRIBUTE.findall(attributes.lower()):
        if key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "")
        ):
            return True
        if key in ("class", "id", "role"):
            words = set(_NAME_WORD.findall(value))
            if words & _BOILERPLATE_WORDS or words in ({"header"}, {"site", "header"}):
                return True
    return False
