"""Tokenize HTML into block-level tags and text blocks, stripping inline markup, scripts, styles and comments."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Block-level elements used for page layout, and those that contain body text.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section td".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary table th tr ul".split()
)
# Tags, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts announcement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice notices notification pagination popup promo related replies reply share sidebar signup
    social sponsor sponsored subscribe toolbar topbar""".split()
)
# Generic layout words. A compound name is boilerplate only if all of its non-boilerplate words are in this set.
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons container form global icons inner item left links list main page panel
    posts primary reader right secondary section site slot sticky thread top unit user wrap wrapper""".split()
)
# A section's id usually repeats its heading, so all other section ids are ignored.
_SECTION_IDS = frozenset(("comments", "replies"))

# The open elements that each start tag implicitly closes, innermost first, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Longer attribute strings bypass the cache, and longer names are replaced by a checksum. Neither affects results.
_MAX_CACHED_ATTRIBUTES_LENGTH = 2000
_MAX_LABEL_LENGTH = 40
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(iframe|noscript|script|style|svg|template|textarea|title)(?=[\s>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Tag(NamedTuple):
    """A block-level start tag. `label` is the tag name plus its first class, role or id, with digits removed."""

    name: str
    label: str
    is_furniture: bool


class Block(NamedTuple):
    """The text between two block boundaries, and the number of its characters that are inside links."""

    text: str
    link_chars: int


def _is_boilerplate_name(words: list[str]) -> bool:
    return (
        bool(keywords := set(words) - _LAYOUT_WORDS) and keywords <= BOILERPLATE_WORDS
    )


def _parse_tag(name: str, attributes: str, in_article: bool) -> Tag:
    attrs = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    identifiers = [*attrs.get("class", "").split(), *attrs.get("role", "").split()]
    if name in CONTAINER_TAGS:
        identifiers += [
            tag_id
            for tag_id in attrs.get("id", "").split()
            if name != "section" or tag_id in _SECTION_IDS
        ]
    word_lists = [re.findall("[a-z]+", identifier) for identifier in identifiers]
    markers = [words for words in word_lists if _is_boilerplate_name(words)] + [
        [name]
    ] * (name in BOILERPLATE_TAGS)
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    suffix = "-".join(word_lists[0]) if word_lists else ""
    label = (
        f"{name}.{suffix if len(suffix) <= _MAX_LABEL_LENGTH else crc32(suffix.encode())}"
        if suffix
        else name
    )
    return Tag(
        name,
        label,
        is_hidden or any(not (in_article and "header" in words) for words in markers),
    )


_parse_tag_cached = lru_cache(maxsize=4096)(_parse_tag)


def _get_tag(name: str, attributes: str, in_article: bool) -> Tag:
    return (
        _parse_tag_cached
        if len(attributes) <= _MAX_CACHED_ATTRIBUTES_LENGTH
        else _parse_tag
    )(name, attributes, in_article)


def _emit_block(fragments: list[str], link_chars: int) -> Iterator[Block]:
    if text := " ".join("".join(fragments).split()):
        yield Block(text, min(link_chars, len(text)))


def tokens(html: str) -> Iterator[Tag | Block | None]:
    """Yield start tags, text blocks and end tags (as None), properly nested even if the HTML is malformed.

    Character references are decoded and whitespace is collapsed. A line break ends a block.
    """
    parts = _MARKUP_PATTERN.split(html)
    open_tags = []
    fragments = []
    link_chars = 0
    in_link = False
    skipped_tags = []
    open_counts = Counter()
    for i in range(0, len(parts), 5):
        if (text := parts[i]) and not skipped_tags:
            fragments.append(
                unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            link_chars += len(fragments[-1]) if in_link else 0
        closing, name, attributes = parts[i + 2 : i + 5] or ("", "br", "")
        if not name:
            continue
        name = name.lower()
        if (
            name not in CONTAINER_TAGS
            and name not in PARAGRAPH_TAGS
            and name not in ("br", "hr")
        ):
            in_link = (
                not closing and "href" in attributes.lower() if name == "a" else in_link
            )
            if name in skipped_tags and closing:
                skipped_tags.pop()
            elif (
                name in skipped_tags
                or not (skipped_tags or closing)
                and _is_inline_boilerplate(name, attributes)
            ):
                skipped_tags.append(name)
            continue
        if fragments:
            yield from _emit_block(fragments, link_chars)
        fragments, link_chars, skipped_tags = [], 0, []
        num_closed = (
            _count_closed_elements(open_tags, name, bool(closing))
            if open_counts[name] or not closing
            else 0
        )
        in_link = in_link and not num_closed
        for _ in range(num_closed):
            open_counts[open_tags.pop()] -= 1
            yield None
        if not closing and name not in ("br", "hr"):
            yield _get_tag(
                name, attributes, bool(open_counts["article"] or open_counts["main"])
            )
            open_tags.append(name)
            open_counts[name] += 1
    yield from [None] * len(open_tags)


def _is_inline_boilerplate(name: str, attributes: str) -> bool:
    is_candidate = name in BOILERPLATE_TAGS or name in ("span", "ins") and attributes
    return bool(is_candidate) and _get_tag(name, attributes, True).is_furniture


def _count_closed_elements(open_tags: list[str], name: str, closing: bool) -> int:
    """Count the open elements closed by a tag. An end tag must match one of `open_tags`."""
    if closing:
        return next(
            num_closed
            for num_closed, open_tag in enumerate(reversed(open_tags), 1)
            if open_tag == name
        )
    num_closed = 0
    for implied_tag in (
        ("p", *_IMPLIED_END_TAGS.get(name, "").split()) if name != "br" else ()
    ):
        num_closed += (
            len(open_tags) > num_closed and open_tags[-1 - num_closed] == implied_tag
        )
    return num_closed
