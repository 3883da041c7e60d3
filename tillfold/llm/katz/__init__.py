"""A Katz back-off language model (Katz, 1987) over all the n-grams of a corpus, without count cut-offs.

    P(w | h) = d(c) c / C(h)        if w was seen c > 0 times after the history h
             = a(h) P(w | h')       otherwise, where h' is h without its oldest word

d is the Good-Turing discount, and a(h) is the back-off weight that makes each history's probabilities sum to 1.
The mass discounted from the unigrams is the probability of an unknown word. If discounting frees no mass, C(h) is
incremented by one so that no text has probability 0.

Each order is stored as a table hash-partitioned by history. To avoid skew, a hot (frequent) history is salted with
the next word to spread it across all partitions, and its total and weight are broadcast. During scoring, each token
is routed to its partition of the highest order, and backs off to the next lower order only if its n-gram is missing.

All records store the history newest word first, followed by the predicted word.
"""

from tillfold.llm.katz.model import KatzModel

__all__ = ["KatzModel"]
