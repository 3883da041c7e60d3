"""Naive reference implementations used to verify the distributed corpus operators."""

import math
import re
import struct
import unicodedata
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import accumulate, count, pairwise, product
from statistics import fmean

import numpy as np
import xxhash

START, END = "<start> ", "<end> "


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def compute_base_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * num_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


class KatzBackoffModel:
    """Dictionary-based n-gram language model with Katz backoff."""

    def __init__(self, texts: Iterable[str | None], order: int = 3, k: int = 5):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(order):
                    self.followers[history[start:]][word] += 1
        self.discounts = {}
        for length in range(order):
            n = Counter(
                c
                for history, counts in self.followers.items()
                if len(history) == length
                for c in counts.values()
            )
            for r in range(1, k + 1):
                if n[1] and n[r] and (k + 1) * n[k + 1] != n[1]:
                    correction = (k + 1) * n[k + 1] / n[1]
                    discount = ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (
                        1 - correction
                    )
                    if 0 < discount < 1 - 1e-9:
                        self.discounts[length, r] = discount
        self._normalised = {}

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = [START] * (self.order - 1) + split_lowercase_words(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def probability(self, history: tuple, word: str) -> float:
        if history and history not in self.followers:
            return self.probability(history[1:], word)
        if history not in self._normalised:
            counts = self.followers[history]
            discounted = {
                token: c * self.discounts.get((len(history), c), 1)
                for token, c in counts.items()
            }
            total = counts.total() + (discounted == counts)
            lower_order_mass = (
                math.fsum(self.probability(history[1:], token) for token in counts)
                if history
                else 0
            )
            self._normalised[history] = (
                discounted,
                total,
                (1 - math.fsum(discounted.values()) / total) / (1 - lower_order_mass),
            )
        discounted, total, backoff_weight = self._normalised[history]
        if word in discounted:
            return discounted[word] / total
        return backoff_weight * (self.probability(history[1:], word) if history else 1)

    def score(self, text: str | None) -> float:
        return math.fsum(
            math.log10(self.probability(*event)) for event in self.events(text)
        )


def simhash(text: str | None) -> int:
    tokens = split_lowercase_words(text)
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = Counter(
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    )
    bit_counts = [
        sum(freq for value, freq in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def hamming_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> set[tuple[int, int]]:
    values = np.array(sorted(set(fingerprints)), np.uint64)
    return {
        (int(left), int(right))
        for i, left in enumerate(values)
        for right in values[i + 1 :][
            np.bitwise_count(values[i + 1 :] ^ left) <= max_distance
        ]
    }


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each id to the lowest id in its connected component, linking fingerprints by Hamming distance."""
    min_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    edges = hamming_pairs(min_ids, max_distance)
    while any(min_ids[left] != min_ids[right] for left, right in edges):
        for left, right in edges:
            min_ids[left] = min_ids[right] = min(min_ids[left], min_ids[right])
    return {doc_id: min_ids[value] for doc_id, value in fingerprints.items()}


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    free_capacities, num_sequences = [], 0
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_capacities, length)
        num_sequences += index == len(free_capacities)
        if (
            remaining := (
                capacity
                if index == len(free_capacities)
                else free_capacities.pop(index)
            )
            - length
        ):
            insort(free_capacities, remaining)
    return num_sequences


def find_nearest_neighbors(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    scores = (np.array(list(vectors.values())) * vectors[query_id]).sum(axis=1)
    ranked = sorted(zip(vectors, scores.tolist()), key=lambda pair: (-pair[1], pair[0]))
    return [pair for pair in ranked if pair[0] != query_id][:k]


def compute_mix_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, capping targets and redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | shares | capped
        capped |= newly_capped


def align_token_groups(
    text: str | None, byte_tokenizer, piece_tokenizer
) -> list[tuple[list[int], list[int]]]:
    """Encode the full text with both tokenizers and split the token ids at their shared byte boundaries."""
    if not text:
        return []
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    char_to_byte = {chr(byte): byte for byte in printable_bytes}
    char_to_byte |= {
        chr(256 + i): byte
        for i, byte in enumerate(sorted(set(range(256)) - set(printable_bytes)))
    }
    a_encoding = byte_tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = piece_tokenizer.encode(text)
    a_ids = a_encoding.ids
    a_bytes = [
        bytes(char_to_byte[char] for char in token) for token in a_encoding.tokens
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in piece_tokenizer.id_to_piece(b_ids)
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_ends, b_ends = (
        dict(zip(accumulate(map(len, token_bytes), initial=0), count()))
        for token_bytes in (a_bytes, b_bytes)
    )
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in pairwise(sorted(a_ends.keys() & b_ends.keys()))
    ]


def token_links(groups: list[tuple[list[int], list[int]]]) -> Counter:
    return Counter(link for a_ids, b_ids in groups for link in product(a_ids, b_ids))


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", " ".join(split_lowercase_words(text))
    )


def source_divergences(docs: list[tuple], min_documents: int, k: int) -> list[tuple]:
    """Compute source divergences from (language, source, text) rows, using a dense term distribution per source."""
    results, docs = [], [
        (lang or "", source or "", terms(text)) for lang, source, text in docs
    ]
    for lang in {lang for lang, _, _ in docs}:
        lang_docs = [
            (source, doc_terms)
            for doc_lang, source, doc_terms in docs
            if doc_lang == lang
        ]
        doc_freq = Counter(
            term for _, doc_terms in lang_docs for term in set(doc_terms)
        )
        vocab = [term for term in doc_freq if doc_freq[term] >= min_documents]
        counts = defaultdict(Counter)
        for source, doc_terms in lang_docs:
            counts[source].update(doc_terms)
            counts[None].update(doc_terms)
        totals = {
            source: sum(counts[source][term] + 5 for term in vocab) for source in counts
        }
        p = {
            source: {
                t: 1 + 10**9 * (counts[source][t] + 5) // totals[source] for t in vocab
            }
            for source in counts
        }
        for source in counts.keys() - {None}:
            other_sources = counts.keys() - {None, source}
            l1_distances = {
                other: sum(abs(p[source][term] - p[other][term]) for term in vocab)
                for other in other_sources
            }
            excess = {
                t: p[source][t] - p[None][t]
                for t in vocab
                if counts[source][t] and p[source][t] > p[None][t]
            }
            for part, scores, limit in (
                ("pair", l1_distances, None),
                ("term", excess, k),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                results += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(results)


def letter_words(text: str | None) -> list[str]:
    letters_only = "".join(
        char if unicodedata.category(char)[0] in "LM" else " " for char in text or ""
    )
    return letters_only.lower().split()


def find_min_sequence_count(
    lengths: list[int], capacity: int, free_capacities: tuple = ()
) -> int:
    """Solve the bin packing by brute force, trying each chunk in every open sequence and in a new one."""
    if not lengths:
        return len(free_capacities)
    first, *rest = lengths
    candidates = {
        (*free_capacities[:i], free - first, *free_capacities[i + 1 :])
        for i, free in enumerate(free_capacities)
        if free >= first
    }
    return min(
        find_min_sequence_count(rest, capacity, state)
        for state in {*candidates, (*free_capacities, capacity - first)}
    )


def jensen_shannon(one: list[float], other: list[float]) -> float:
    if not sum(one):
        return 1.0
    pairs = [(p / sum(one), q / sum(other)) for p, q in zip(one, other)]
    return math.sqrt(
        sum(
            prob * math.log2(2 * prob / sum(pair))
            for pair in pairs
            for prob in pair
            if prob
        )
        / 2
    )


def quality_verdicts(
    docs: list[tuple[str | None, str]], char_classes: Iterable[str]
) -> list[tuple]:
    """Return (kept, nearest language, character distance, word distance) for each (language, text) row."""
    counts = defaultdict(Counter)
    for lang, text in docs:
        counts[lang].update(letter_words(text))
    top_words = {
        lang: sorted(freqs, key=lambda word: (-freqs[word], word))[:16]
        for lang, freqs in counts.items()
        if lang
    }

    def build_histograms(text, lang):
        overrides = dict.fromkeys(" \t\n\v\f\r", "Zs") | dict.fromkeys("#*$%&|<>", "So")
        category_counts = Counter(
            overrides.get(char, unicodedata.category(char)) for char in text
        )
        word_counts = Counter(
            word if word in top_words[lang] else None for word in letter_words(text)
        )
        return [
            sum(map(category_counts.__getitem__, char_class.split()))
            for char_class in char_classes
        ], [word_counts[w] for w in (*top_words[lang], None)]

    def find_nearest_language(text, references):
        candidates = []
        for lang, reference in references.items():
            histograms = build_histograms(text, lang)
            distances = list(map(jensen_shannon, histograms, reference))
            noise = [
                2 * (len(bins) - 1) / (8 * math.log(2) * max(sum(bins), 1))
                for bins in histograms
            ]
            distance_ratio = max(
                d / math.sqrt(limit**2 + n)
                for d, limit, n in zip(distances, (0.17, 0.22), noise)
            )
            candidates.append((distance_ratio, lang, *distances))
        return min(candidates, default=(0,))

    valid_docs = {
        (lang, text)
        for lang, text in docs
        if lang and letter_words(text) and not compute_base_counts(text)[-1]
    }
    references = {}
    for _ in range(2):
        accepted = [
            (lang, build_histograms(text, lang))
            for lang, text in valid_docs
            if find_nearest_language(text, references)[0] <= 1
        ]
        references = {
            ref_lang: [
                sum(
                    np.divide(histograms[i], sum(histograms[i]))
                    for lang, histograms in accepted
                    if lang == ref_lang
                )
                for i in (0, 1)
            ]
            for ref_lang in top_words
        }
    results = [
        (find_nearest_language(text, references), compute_base_counts(text)[-1])
        for _, text in docs
    ]
    return [
        (distance_ratio <= 1 and not failed, *rest)
        for (distance_ratio, *rest), failed in results
    ]


def toxicity_score(text: str | None, vocab: list[str], weights: list[float]) -> float:
    tokens = letter_words(text)
    counts = Counter(tokens) + Counter(
        f"{word[:size]}-" for word in tokens for size in range(4, min(len(word), 7) + 1)
    )
    margin = weights[-1]
    for term, count_weight, density_weight in zip(vocab, weights[::2], weights[1::2]):
        if counts[term]:
            margin += count_weight * min(
                counts[term] / 4, 1
            ) + density_weight * math.sqrt(min(100 * counts[term] / len(tokens), 1))
    return 1 / (1 + math.exp(-margin))


def _ngram_buckets(word: str) -> list[int]:
    """Return hash buckets for the character 1- to 4-grams of a space-padded word, using SplitMix64 per character."""
    padded, buckets = f" {word} ", []
    for start in range(len(padded) - 1):
        value = 0
        for char in padded[start : start + 4]:
            value = ((value ^ ord(char)) + 0x9E3779B97F4A7C15) % 2**64
            value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
            value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
            value ^= value >> 31
            buckets.append(value >> 47)
    return buckets


def predicted_languages(
    training_rows: list[tuple[str, str]], texts: list[str]
) -> list[tuple[str, float]]:
    """Train a naive Bayes classifier per binary split of the languages, then predict with loss-weighted decoding."""
    languages = sorted({lang for lang, _ in training_rows})
    counts = defaultdict(Counter)
    for lang, text in set(training_rows):
        counts[lang].update(
            bucket
            for word in set(letter_words(text))
            for bucket in _ngram_buckets(word)
        )
    totals = {lang: counts[lang].total() for lang in languages}
    splits = [
        dict(zip(languages, (*signs, -1)))
        for signs in product((1, -1), repeat=len(languages) - 1)
        if 1 in signs
    ]

    def compute_margin(text, signs):
        log_odds = ngram_weight = 0
        for word, freq in Counter(letter_words(text)).items():
            ngram_weight += 4 * (len(word) + 1) * math.sqrt(freq)
            for bucket in _ngram_buckets(word):
                rates = {
                    lang: counts[lang][bucket] / totals[lang] for lang in languages
                }
                pos_rate, neg_rate = (
                    fmean(rates[lang] for lang in rates if signs[lang] == sign)
                    for sign in (1, -1)
                )
                smoothing = 0.01 * (fmean(rates.values()) + 2**-17)
                log_odds += math.sqrt(freq) * math.log(
                    (pos_rate + smoothing) / (neg_rate + smoothing)
                )
        return log_odds / math.sqrt(ngram_weight)

    def compute_smoothed_accuracy(lang, signs):
        correct = [
            compute_margin(text, signs) * signs[lang] > 0
            for label, text in set(training_rows)
            if label == lang
        ]
        return (sum(correct) + 1) / (len(correct) + 2)

    weights = {
        lang: [compute_smoothed_accuracy(lang, signs) for signs in splits]
        for lang in languages
    }
    predictions = []
    for text in texts:
        losses = {
            lang: [
                math.log1p(math.exp(-s[lang] * compute_margin(text, s))) for s in splits
            ]
            for lang in languages
        }
        scores = {
            lang: math.exp(-2 * np.average(losses[lang], weights=weights[lang]))
            for lang in languages
        }
        predictions.append(
            (max(scores, key=scores.get), max(scores.values()) / sum(scores.values()))
        )
    return predictions
