"""Parse HTML pages into text blocks with markup-derived features, which ``html_text`` uses to classify them."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from quayside.llm.tasks import batch_column

# A block's page region according to the markup: unmarked, article content, or boilerplate (FURNITURE).
UNMARKED, ARTICLE, FURNITURE = 0, 1, 2

# The most common words in English, German, French, Spanish and Portuguese.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we
    were which will with you
    als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von wird zu
    à au avec ce dans de du elle en est et il la le les ne ou par pas pour que qui sur un une
    al como con del el las lo los más no para por se su una y
    com da das do dos e em é na não o os um uma
    """.split())

_BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset("blockquote li ol p pre ul".split())

# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Keywords in a class, id or role that indicate boilerplate, followed by the names that indicate an article.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget
    """.split())
_ARTICLE_NAME_PATTERN = re.compile(
    r"article|main|(article|entry|main|post|story)[-_]?(body|content|text)"
)
# Modifier classes such as "has-sidebar" or "tag-social" don't identify the element's role.
_MODIFIER_NAME_PATTERN = re.compile(r"(^|[-_])(category|has|no|tag|with|without)[-_]")
_MAX_NESTED_WRAPPERS = 3

_FIELDS = {
    "text": pa.string(),
    "words": pa.int32(),
    "stop_words": pa.int32(),
    "link_chars": pa.int32(),
    "heading": pa.bool_(),
    "region": pa.int32(),
    # The id of the element containing the block and its sibling paragraphs, and a hash of its tag and class path.
    "parent": pa.int32(),
    "path": pa.int64(),
    # The parent's unlinked text length, relative to the maximum over all parents on the page.
    "parent_share": pa.float64(),
}


class _Element(NamedTuple):
    """An open element and the state its content inherits. Element ids are assigned in document order."""

    tag: str = ""
    block_tag: str = ""
    parent: int = 0
    path: int = 0
    region: int = UNMARKED
    region_from: int = 0
    unseen: bool = False


class _Block(NamedTuple):
    words: list[str]
    link_chars: int
    element: _Element

    @property
    def unlinked_chars(self) -> int:
        return max(sum(map(len, self.words)) - self.link_chars, 0)


def _classify_region(
    tag: str, attributes: dict[str, str | None], enclosing_region: int
) -> int:
    if enclosing_region == FURNITURE or tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if tag in ("html", "body"):
        return enclosing_region
    names = (
        " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
        )
        .lower()
        .split()
    )
    words = {
        word
        for name in names
        if not _MODIFIER_NAME_PATTERN.search(name)
        for word in re.findall("[a-z]+", name)
    }
    # Exempt an article's own header, which contains its title, and headings, whose ids just repeat their text.
    is_page_header = enclosing_region != ARTICLE and (
        tag == "header" or "header" in words
    )
    if tag not in _HEADING_TAGS and (
        is_page_header or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    ):
        return FURNITURE
    return (
        ARTICLE
        if any(map(_ARTICLE_NAME_PATTERN.fullmatch, [tag, *names]))
        else enclosing_region
    )


def _create_child_element(
    enclosing: _Element,
    tag: str,
    attributes: dict[str, str | None],
    element_id: int,
    is_wrapper: bool,
) -> _Element:
    if tag in _INVISIBLE_TAGS:
        return _Element(tag, unseen=True)
    _, block_tag, parent, path, region, region_root_id, is_excluded = enclosing
    if (
        not is_wrapper
        and (region := _classify_region(tag, attributes, region)) != enclosing.region
    ):
        # Inline boilerplate can't be classified separately from its block, so exclude it here.
        region_root_id = element_id
        is_excluded = is_excluded or (region == FURNITURE and tag not in _BLOCK_TAGS)
    if tag in _BLOCK_TAGS:
        block_tag = tag
        if tag not in _PARAGRAPH_TAGS:
            parent = element_id
            path = zlib.crc32(f"{tag} {attributes.get('class')}".encode(), path)
    is_hidden = (
        "hidden" in attributes
        or "display:none" in (attributes.get("style") or "").replace(" ", "").lower()
    )
    return _Element(
        tag, block_tag, parent, path, region, region_root_id, is_excluded or is_hidden
    )


class _BlockParser(HTMLParser):
    """Split HTML into text blocks. Elements whose ids are in ``wrapper_ids`` inherit the enclosing region."""

    def __init__(self, wrapper_ids: Collection[int]) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self._wrappers = wrapper_ids
        self._open = [_Element()]
        self._open_tags = Counter()
        self._elements = 0
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._first_text_in = None

    def _end_block(self) -> None:
        if self._first_text_in:
            self.blocks.append(
                _Block(
                    "".join(self._parts).split(), self._link_chars, self._first_text_in
                )
            )
        self._parts, self._link_chars, self._first_text_in = [], 0, None

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive ones as a paragraph boundary."""
        self._parts.append(" ")
        if self._after_break:
            self._end_block()
        self._after_break = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        if tag in _BLOCK_TAGS:
            if (
                unclosed_tag := self._open[-1].block_tag
            ) == "p" or unclosed_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(unclosed_tag)
            if not self._open[-1].unseen:
                self._end_block()
        if tag not in _VOID_TAGS:
            self._elements += 1
            self._open_tags[tag] += 1
            is_wrapper = self._elements in self._wrappers
            self._open.append(
                _create_child_element(
                    self._open[-1], tag, dict(attrs), self._elements, is_wrapper
                )
            )

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any unclosed descendants. An unmatched end tag closes no elements."""
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1].unseen:
            return
        self._parts.append(data)
        if visible_text := data.strip():
            self._first_text_in, self._after_break = (
                self._first_text_in or self._open[-1],
                False,
            )
            self._link_chars += len(visible_text) if self._open_tags["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_block()


def _find_content_wrapper(blocks: list[_Block]) -> int | None:
    """Return the id of a boilerplate element containing the title and most of the text, e.g. a page-wide form."""
    chars_by_region = Counter()
    for block in blocks:
        chars_by_region[block.element.region_from] += block.unlinked_chars
    titles = (block.element for block in blocks if block.element.block_tag == "h1")
    threshold = chars_by_region.total() * 2 / 3
    return next(
        (
            h1.region_from
            for h1 in titles
            if h1.region == FURNITURE and chars_by_region[h1.region_from] > threshold
        ),
        None,
    )


def _parse(html: str, wrapper_ids: tuple[int, ...] = ()) -> list[_Block]:
    parser = _BlockParser(wrapper_ids)
    # Browsers treat a marked section as a comment, but some versions of Python's parser raise on it.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    wrapper_id = (
        _find_content_wrapper(parser.blocks)
        if len(wrapper_ids) < _MAX_NESTED_WRAPPERS
        else None
    )
    return (
        parser.blocks
        if wrapper_id is None
        else _parse(html, (*wrapper_ids, wrapper_id))
    )


def _iter_block_features(blocks: list[_Block]) -> Iterator[tuple]:
    chars_by_parent = Counter()
    for block in blocks:
        chars_by_parent[block.element.parent] += (
            block.unlinked_chars if block.element.region != FURNITURE else 0
        )
    max_parent_chars = max([1, *chars_by_parent.values()])
    for words, link_chars, element in blocks:
        text = " ".join(words)
        n_stop_words = sum(
            map(
                STOP_WORDS.__contains__,
                text.lower().replace(",", "").replace(".", "").split(),
            )
        )
        dom_features = (
            element.region,
            element.parent,
            element.path,
            chars_by_parent[element.parent] / max_parent_chars,
        )
        yield text, len(
            words
        ), n_stop_words, link_chars, element.block_tag in _HEADING_TAGS, *dom_features


def extract_blocks(html: Column | str) -> Column:
    """Return the non-empty text blocks in document order. Malformed HTML is parsed on a best-effort basis."""
    blocks_type = pa.list_(pa.struct(_FIELDS))

    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_iter_block_features(_parse(page or "")))
                for page in pages.to_pylist()
            ],
            blocks_type,
        )

    return batch_column(parse_batch, from_arrow_type(blocks_type).simpleString(), html)
