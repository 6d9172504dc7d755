"""Parse an HTML page into text runs and hashed element subtrees, and extract its main text."""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Boilerplate is detected by tag name, or by a keyword in the element's class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo
    cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_COMMENT_WORDS = frozenset("comment commentlist comments replies reply".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# State and taxonomy classes (e.g. "has-sidebar", "tag-social"), which do not indicate the element's own role.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S+|\S+[-_](?:closed|enabled|open)(?!\S))"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_BREAK_MARKER = "\0"

ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
SUSPECT = "suspect"


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning ``runs[first:end]``. ``size`` and ``link_size`` are text lengths in characters."""

    tag: str
    role: str | None
    parent: "Element | None"
    first: int
    in_article: bool = False
    in_content: bool = False
    end: int = 0
    digest: int = 0
    size: int = 0
    link_size: int = 0
    links: int = 0
    has_text: bool = False
    has_title: bool = False
    has_article: bool = False
    content: xxh3_64 = field(default_factory=xxh3_64)


class ParsedPage:
    """A parsed HTML page. Parsing takes linear time and tolerates malformed or deeply nested markup."""

    def __init__(self, html: str):
        self.runs: list[str] = []
        self.root = self._current = Element("body", None, None, 0)
        self.elements: list[Element] = []
        self._blocks = [self.root]
        self._open_tags = Counter()
        first_run, *tokens = _MARKUP_PATTERN.split(
            html.replace(_BREAK_MARKER, "").removeprefix("\ufeff")
        )
        self._add_text(first_run)
        for _, slash, tag, attributes, run in zip(*[iter(tokens)] * 5):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if run:
                self._add_text(run)
        self._close(self.root)

    def subtrees(self) -> list[Element]:
        """Return block elements with text. Inline elements are excluded because removing one would break a sentence."""
        return [
            element
            for element in self.elements
            if element.has_text and element.tag in _BLOCK_TAGS
        ]

    def identity(self) -> int:
        """Return a deduplication hash shared by copies of an article, regardless of the surrounding markup."""
        article_digests = [
            element.digest
            for element in self.elements
            if element.role == ARTICLE and element.has_text
        ]
        return hash(tuple(article_digests or [self.root.digest]))

    def main_text(self, template_digests: Container[int]) -> str:
        """Remove boilerplate and subtrees matching ``template_digests``, then return the page's main text."""
        page_size = sum(element.size for element in self.elements)
        retained = []
        for element in self.elements[:-1]:
            if element.digest in template_digests or _is_boilerplate(
                element, page_size
            ):
                self.runs[element.first : element.end] = [""] * (
                    element.end - element.first
                )
                while retained and retained[-1].first >= element.first:
                    retained.pop()
            elif element.size:
                retained.append(element)
                _add_to_parent(element)
        text = _BREAK_MARKER.join(
            "".join(self.runs[part.first : part.end])
            for part in self._main_parts(retained)
        )
        return "\n".join(
            filter(
                None, (" ".join(block.split()) for block in text.split(_BREAK_MARKER))
            )
        )

    def _main_parts(self, retained: list[Element]) -> list[Element]:
        articles = [
            element
            for element in retained
            if element.role == ARTICLE and not element.parent.in_article
        ]
        if titled_articles := [article for article in articles if article.has_title]:
            return titled_articles
        # When the page title is outside the articles, small articles are teasers for other pages.
        max_article_size = max((article.size for article in articles), default=0)
        if articles and (
            3 * max_article_size >= self.root.size or not self.root.has_title
        ):
            return [
                article for article in articles if 4 * article.size >= max_article_size
            ]
        main_elements = (element for element in retained if element.role == MAIN)
        title_wrappers = (
            element
            for element in retained
            if element.has_title and 3 * element.size > 2 * self.root.size
        )
        return [next(main_elements, None) or next(title_wrappers, self.root)]

    def _add_text(self, run: str) -> None:
        self.runs.append(unescape(run))
        if text := self.runs[-1].strip():
            self._current.content.update(text.encode())
            self._current.size += len(text)
            self._current.has_text = True

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, "").split()
            while tag != "br" and (
                self._blocks[-1].tag == "p" or self._blocks[-1].tag in tags_to_close
            ):
                self._close(self._blocks[-1])
            self.runs.append(_BREAK_MARKER)
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        parent = self._current
        role = _classify_element(tag, attributes, parent.in_content)
        context_flags = (
            parent.in_article or role == ARTICLE,
            parent.in_content or role in (ARTICLE, MAIN),
        )
        self._current = Element(tag, role, parent, len(self.runs), *context_flags)
        self._open_tags[self._scoped(tag)] += 1
        if tag in _BLOCK_TAGS:
            self._blocks.append(self._current)

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[self._scoped(tag)]:
            element = self._current
            while element.tag != tag:
                element = element.parent
            self._close(element)
        elif tag in ("p", "br"):
            self.runs.append(_BREAK_MARKER)

    def _scoped(self, tag: str) -> tuple[str, int]:
        """Return the open-tag key, scoped so that an inline end tag cannot close anything outside its block."""
        return tag, 0 if tag in _BLOCK_TAGS else len(self._blocks)

    def _close(self, target: Element) -> None:
        """Close open elements up to and including ``target``, hashing each one's tag, text and child digests."""
        element = None
        while element is not target:
            element = self._current
            parent = self._current.parent
            element.content.update(f"<{element.tag} {element.in_article}>".encode())
            element.digest, element.end = element.content.intdigest() >> 1, len(
                self.runs
            )
            self._open_tags[self._scoped(element.tag)] -= 1
            if element.tag in _BLOCK_TAGS:
                self._blocks.pop()
                self.runs.append(_BREAK_MARKER)
            if parent and element.has_text:
                parent.content.update(element.content.digest())
                parent.has_text = True
            self.elements.append(element)
            self._current = parent


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str, in_content: bool) -> str | None:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _STATE_CLASS_PATTERN.sub("", identifiers)
        )
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if tag in ("html", "body"):
        return None
    if (
        is_hidden
        or words & _COMMENT_WORDS
        or (tag in _BOILERPLATE_TAGS and not (tag == "header" and in_content))
    ):
        return FURNITURE
    if (
        tag == "article"
        or attrs.get("role") == "article"
        or attrs.get("itemprop") == "articleBody"
    ):
        return ARTICLE
    if tag == "main" or attrs.get("role") == "main":
        return MAIN
    return (
        SUSPECT
        if tag in ("form", "header") or (words & _BOILERPLATE_WORDS and tag != "h1")
        else None
    )


def _is_boilerplate(element: Element, page_size: int) -> bool:
    """Return whether an element is boilerplate, based on its role and link density.

    ``SUSPECT`` elements need extra checks: a form or a class such as "sidebar-layout" may wrap the article,
    and the article's own header contains its title.
    """
    if element.role == SUSPECT:
        is_titled_article = element.has_title and (
            element.has_article or element.in_content
        )
        return not (
            is_titled_article
            or (
                (element.has_title or element.has_article)
                and 2 * element.size > page_size
            )
        )
    is_menu = (
        element.links >= 3
        and element.link_size >= 0.8 * element.size
        and not element.has_article
    )
    is_prose = element.tag == "p" and element.in_content
    return element.role == FURNITURE or (
        is_menu and element.role is None and not is_prose
    )


def _add_to_parent(element: Element) -> None:
    parent = element.parent
    parent.size += element.size
    parent.link_size += element.size if element.tag == "a" else element.link_size
    parent.links += element.links + (element.tag == "a")
    parent.has_title |= element.has_title or element.tag == "h1"
    parent.has_article |= element.has_article or element.role in (ARTICLE, MAIN)
