"""Extract a page's main article by matching the page against its site's wrapper.

The article is the container whose slots hold the most body text across the site, even on a page where a sidebar
happens to be longer. Everything between its first and last variable text is included, even constant subheadings and
links. Within that range, only elements marked as boilerplate (`is_furniture`) are dropped.
"""

from collections.abc import Generator
from dataclasses import dataclass, field

from tillfold.llm.markup import CONTAINER_TAGS, tokens
from tillfold.llm.wrappers import (
    TEXT_TAG,
    Term,
    align,
    build_page_wrapper,
    run_trampoline,
)

MIN_TEMPLATE_PAGES = 3
MAX_LINK_SHARE = 0.5

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTENT_TAGS = _HEADINGS | {"article", "main", "p"}
# Contribution of text to its container's article score, for template text, text in a nested section or repeated
# container, and text in any other nested container, respectively.
_TEMPLATE_WEIGHT = 0.02
_SECTION_WEIGHT = 0.55
_NESTED_WEIGHT = 0.35
# Container score multipliers, keyed by (contains the headline, is an `article` element).
_WEIGHT_FACTORS = {
    (False, False): 1,
    (True, False): 1.5,
    (False, True): 1.5,
    (True, True): 6,
}


@dataclass(frozen=True)
class _TextSlot:
    """A text slot on a page, with its `blocks`, wrapper term (`site`) and enclosing content tags (`within`)."""

    blocks: list[int]
    site: Term
    within: frozenset[str]

    @property
    def is_template(self) -> bool:
        return self.site.digest is not None and self.site.pages >= MIN_TEMPLATE_PAGES

    @property
    def is_links(self) -> bool:
        return (
            self.site.link_chars > MAX_LINK_SHARE * self.site.chars
            and not {"article", "p"} <= self.within
        )

    @property
    def is_heading(self) -> bool:
        """Whether the slot is a heading. Constant linked text, such as the site name, is excluded."""
        return bool(self.within & _HEADINGS) and not (
            self.is_template and self.is_links
        )

    @property
    def is_headline(self) -> bool:
        return "h1" in self.within and self.is_heading

    @property
    def weight(self) -> float:
        if "h1" in self.within or self.is_links:
            return 0
        return (self.site.chars - self.site.link_chars) * (
            _TEMPLATE_WEIGHT if self.is_template else 1
        )


@dataclass(frozen=True)
class _Region:
    """A container element, with its mean `weight` across the site, `slots` on the page and wrapper term (`site`)."""

    weight: float
    slots: range
    site: Term


def _is_page_container(tag_name: str, inner_tags: set[str]) -> bool:
    """Return whether an element marked as boilerplate actually wraps the whole page."""
    return (
        "main" in inner_tags
        or "h1" in inner_tags
        and (
            "article" in inner_tags or tag_name in ("div", "form") and "p" in inner_tags
        )
    )


def _get_propagation_weight(term: Term) -> float:
    if term.tag.name not in CONTAINER_TAGS:
        return 1
    return (
        _SECTION_WEIGHT if term.loop or term.tag.name == "section" else _NESTED_WEIGHT
    )


@dataclass
class _PageMatch:
    """A page's non-boilerplate `slots` and the `regions` that contain them, in post-order."""

    slots: list[_TextSlot] = field(default_factory=list)
    regions: list[_Region] = field(default_factory=list)

    def add(self, own: Term, site_term: Term, outer_tags: frozenset[str]) -> Generator:
        """Match the page term `own` against `site_term`. Return its site-wide weight and the content tags it holds."""
        if own.tag == TEXT_TAG:
            self.slots.append(slot := _TextSlot(own.blocks, site_term, outer_tags))
            return slot.weight, (
                {"headline"} if slot.is_headline and not slot.is_template else set()
            )
        tag_name = own.tag.name
        first_slot = len(self.slots)
        first_region = len(self.regions)
        weight, inner_tags = 0, {tag_name} & _CONTENT_TAGS
        outer_tags |= inner_tags
        for site_child, page_child in align(site_term.parts, own.parts):
            if page_child:
                child_weight, child_tags = yield self.add(
                    page_child, site_child or page_child, outer_tags
                )
                weight += child_weight * _get_propagation_weight(
                    site_child or page_child
                )
                inner_tags |= child_tags
        if own.tag.is_furniture and not _is_page_container(tag_name, inner_tags):
            del self.slots[first_slot:], self.regions[first_region:]
            return 0, inner_tags - {"headline"}
        if tag_name in CONTAINER_TAGS and len(self.slots) > first_slot:
            factor = _WEIGHT_FACTORS["headline" in inner_tags, tag_name == "article"]
            self.regions.append(
                _Region(
                    weight / site_term.uses * factor,
                    range(first_slot, len(self.slots)),
                    site_term,
                )
            )
        return weight, inner_tags

    def article(self) -> _Region:
        """Return the region with the highest weight, or its enclosing `article` element if there is one."""
        best_index = max(
            range(len(self.regions)), key=lambda index: self.regions[index].weight
        )
        enclosing = [
            region
            for region in self.regions[best_index:]
            if self.regions[best_index].slots.start in region.slots
        ]
        return next(
            (region for region in enclosing if region.site.tag.name == "article"),
            enclosing[0],
        )


def _select_article_blocks(slots: list[_TextSlot], num_pages: int) -> list[int]:
    """Return the blocks from the first to the last page-specific one, plus the headings directly before them.

    A template text is site-wide if it is identical on at least half of the pages. If every text is site-wide, the
    pages are treated as duplicates of one article.
    """
    body_slots = [slot for slot in slots if not slot.is_links and not slot.is_headline]
    page_slots = [
        slot
        for slot in body_slots
        if not (slot.is_template and 2 * slot.site.pages >= num_pages)
    ] or body_slots
    anchors = [block for slot in slots if slot.is_headline for block in slot.blocks]
    anchors += [block for slot in page_slots for block in slot.blocks]
    first, last = min(anchors, default=0), max(anchors, default=-1)
    headings = {block for slot in slots if slot.is_heading for block in slot.blocks}
    while first - 1 in headings:
        first -= 1
    return sorted(
        block for slot in slots for block in slot.blocks if first <= block <= last
    )


def extract_main_text(html: str, wrapper: Term | None = None) -> str:
    """Return a page's article text, one block per line. Elements not in the wrapper are scored from the page alone."""
    page_wrapper, texts = build_page_wrapper(tokens(html))
    match = _PageMatch()
    run_trampoline(match.add(page_wrapper, wrapper or page_wrapper, frozenset()))
    if not match.regions:
        return ""
    region = match.article()
    slots = match.slots[region.slots.start : region.slots.stop]
    blocks = _select_article_blocks(slots, region.site.pages)
    if blocks and not any(slot.is_headline for slot in slots):
        # Only include a headline above the article if it is known to vary or directly precedes the article.
        headlines = [
            block
            for slot in match.slots
            if slot.is_headline and not slot.is_template
            for block in slot.blocks
            if block < blocks[0]
            and (
                slot.site.digest is None
                or slot.site.pages == 1
                and block == blocks[0] - 1
            )
        ]
        blocks[:0] = sorted(headlines)[-1:]
    return "\n".join(texts[block] for block in blocks)
