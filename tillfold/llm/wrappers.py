"""Wrapper induction: infer a site's page template as a union-free regex (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialised from one page and generalised by aligning it with the next, level by level. A text mismatch
turns a constant into a slot. On a tag mismatch, terms found on only one side become optional and recurring terms
become a repeated group. There is no alternation: a mix of paragraphs and lists is `(p? ul?)+`.
"""

from collections import defaultdict, deque
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass, field, fields
from difflib import SequenceMatcher
from itertools import groupby
from zlib import crc32

from tillfold.llm.markup import CONTAINER_TAGS, Block, Tag

TEXT_TAG = Tag("", "#text", False)
PAGE_TAG = Tag("div", "page", False)

# A few generic sibling containers are usually page layout. These are the minimum repeats needed to treat them as a
# list, for text-only containers and for containers with child elements respectively.
_MIN_TEXT_REPEATS = 3
_MIN_CONTAINER_REPEATS = 6


def run_trampoline(generator: Generator):
    """Run a generator that yields its recursive calls and return its result, avoiding the recursion limit."""
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


@dataclass(slots=True)
class Term:
    """A wrapper tree node, either text or an element with child `parts`, and its statistics across pages.

    Attributes:
        loop: The repeated group id. Adjacent siblings with the same positive id form one group.
        pages: The number of pages the term occurs on.
        uses: The total number of occurrences.
        chars: The text length summed over all occurrences, of which `link_chars` are inside links.
        digest: A checksum of the text while it is constant across pages; None once it becomes a slot.
        blocks: The indices of the text's blocks, in a single-page wrapper.
    """

    tag: Tag
    parts: list["Term"] = field(default_factory=list)
    optional: bool = False
    loop: int = 0
    pages: int = 1
    uses: int = 1
    chars: int = 0
    link_chars: int = 0
    digest: int | None = 0
    blocks: list[int] = field(default_factory=list)

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in breadth-first order."""
        queue = deque([self])
        while queue:
            yield (term := queue.popleft())
            queue += term.parts

    def keep_outermost(self, max_terms: int) -> None:
        """Prune the tree to its first `max_terms` terms in breadth-first order."""
        remaining = max_terms - 1
        for term in self.walk():
            del term.parts[remaining:]
            remaining -= len(term.parts)

    def to_list(self) -> list:
        """Serialise the tree to a JSON-compatible list in breadth-first order, omitting `blocks`."""
        field_names = [f.name for f in fields(self)[2:-1]]
        return [
            [term.tag, len(term.parts), *[getattr(term, name) for name in field_names]]
            for term in self.walk()
        ]

    @classmethod
    def from_list(cls, values: list) -> "Term":
        """Deserialise a tree from the output of `to_list`."""
        terms = [cls(Tag(*tag), [], *field_values) for tag, _, *field_values in values]
        offset = 1
        for term, (_, num_children, *_) in zip(terms, values):
            term.parts = terms[offset : offset + num_children]
            offset += num_children
        return terms[0]

    def __str__(self) -> str:
        body = ""
        for loop, members in groupby(self.parts, lambda part: part.loop):
            pattern = "".join(
                f"({member})?" if member.optional else str(member) for member in members
            )
            body += f"({pattern})+" if loop else pattern
        if self.tag == TEXT_TAG:
            return "#slot" if self.digest is None else "#constant"
        return f"<{self.tag.label}>{body}</>"


def _term_signature(term: Term) -> tuple:
    """Return the key for matching sibling terms: the tag, plus the child tags for a generic container."""
    return term.tag, (
        frozenset(part.tag for part in term.parts)
        if term.tag.label in CONTAINER_TAGS
        else None
    )


def _min_repeats(child_tags: frozenset | None) -> int:
    if child_tags is None:
        return 2
    return _MIN_TEXT_REPEATS if child_tags == {TEXT_TAG} else _MIN_CONTAINER_REPEATS


def align(left: list[Term], right: list[Term]) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences by signature, then by tag within the gaps. Unmatched terms are paired with None."""
    if len(left) == len(right) and all(a.tag == b.tag for a, b in zip(left, right)):
        return list(zip(left, right))
    return list(_align_by([_term_signature, lambda term: term.tag], left, right))


def _align_by(
    keys: list, left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    if not (keys and left and right):
        yield from [(term, None) for term in left] + [(None, term) for term in right]
        return
    matcher = SequenceMatcher(
        None, list(map(keys[0], left)), list(map(keys[0], right)), autojunk=False
    )
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        segments = left[left_start:left_end], right[right_start:right_end]
        yield from (
            zip(*segments) if opcode == "equal" else _align_by(keys[1:], *segments)
        )


def generalise(wrapper: Term, other: Term) -> None:
    """Generalise `wrapper` in place to also match `other`. Subtrees of `other` are moved into it, not copied."""
    run_trampoline(_generalise(wrapper, other, same_page=False))


def _generalise(wrapper: Term, other: Term, same_page: bool) -> Generator:
    if same_page:
        wrapper.pages = max(wrapper.pages, other.pages)
        wrapper.digest = (
            None
            if None in (wrapper.digest, other.digest)
            else wrapper.digest + other.digest
        )
        wrapper.blocks += other.blocks
    else:
        wrapper.pages += other.pages
        wrapper.digest = wrapper.digest if wrapper.digest == other.digest else None
    wrapper.optional |= other.optional
    wrapper.uses += other.uses
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    if not (wrapper.parts or other.parts):
        return
    parts, loops = [], defaultdict(list)
    for index, pair in enumerate(align(wrapper.parts, other.parts)):
        for side, term in enumerate(pair):
            if term and term.loop:
                loops[side, term.loop].append(index)
        parts.append(pair[0] or pair[1])
        if all(pair):
            yield _generalise(*pair, same_page)
        else:
            parts[-1].optional = True
    wrapper.parts = (
        (yield from _fold_repeats(parts, loops.values(), same_page))
        if len(parts) > 1 or loops
        else parts
    )


def _fold_repeats(
    terms: list[Term], loops: Iterable[list[int]], same_page: bool
) -> Generator:
    """Merge recurring terms, and mark each range spanned by them or by `loops` as a repeated group."""
    indices_by_signature = defaultdict(list)
    for index, term in enumerate(terms):
        indices_by_signature[_term_signature(term)].append(index)
    repeats = [
        indices
        for (_, child_tags), indices in indices_by_signature.items()
        if len(indices) >= _min_repeats(child_tags)
    ]
    span_ends, merged = {}, set()
    for span in (*loops, *repeats):
        span_ends[span[0]] = max(span_ends.get(span[0], 0), span[-1])
    for first, *duplicates in repeats:
        merged.update(duplicates)
        for index in duplicates:
            yield _generalise(terms[first], terms[index], same_page)

    folded, loop, loop_end = [], 0, -1
    for index, term in enumerate(terms):
        loop += index > loop_end
        loop_end = max(loop_end, span_ends.get(index, -1))
        if index not in merged:
            term.loop = loop if index <= loop_end else 0
            if term.loop and folded and folded[-1].loop == loop:
                term.optional = folded[-1].optional = True
            folded.append(term)
    return folded


def build_page_wrapper(tokens: Iterable[Tag | Block | None]) -> tuple[Term, list[str]]:
    """Build a single page's wrapper from its tokens and return it with the text of each block."""
    stack, texts = [Term(PAGE_TAG)], []
    for token in tokens:
        if token is None:
            element = stack.pop()
            if len(element.parts) > 1:
                element.parts = run_trampoline(
                    _fold_repeats(element.parts, (), same_page=True)
                )
            if element.parts:
                stack[-1].parts.append(element)
        elif isinstance(token, Tag):
            stack.append(Term(token))
        else:
            text, link_chars = token
            char_counts = {"chars": len(text), "link_chars": link_chars}
            stack[-1].parts.append(
                Term(
                    TEXT_TAG,
                    digest=crc32(text.encode()),
                    blocks=[len(texts)],
                    **char_counts,
                )
            )
            texts.append(text)
    stack[0].parts = run_trampoline(_fold_repeats(stack[0].parts, (), same_page=True))
    return stack[0], texts
