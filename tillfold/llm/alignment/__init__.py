"""Token alignment between two tokenizers, for distilling or transferring a model across vocabularies.

`groups` splits both token ID sequences at shared byte boundaries and links all tokens in the same group.
`links` counts the linked ID pairs over a corpus to build a translation table, and scores documents against it.
"""

from tillfold.llm.alignment.groups import TokenizerPair, align_tokens, group_ids
from tillfold.llm.alignment.links import count_pairs, list_links, score_links

__all__ = [
    "TokenizerPair",
    "align_tokens",
    "count_pairs",
    "group_ids",
    "list_links",
    "score_links",
]
