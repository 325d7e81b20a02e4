"""Pure-Python reference implementations of the text operators over ``(id, text)`` pairs, to verify Spark results."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

Docs = list[tuple[int, str | None]]

WHITESPACE = " \t\n\x0b\x0c\r"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def build_ngrams(words: list, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_exact_duplicate_groups(docs: Docs) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(f"[{WHITESPACE}]+", " ", text or "")].append(doc_id)
    return [
        (member_id, min(ids), len(ids), member_id == min(ids), sha256(text))
        for text, ids in groups.items()
        for member_id in ids
    ]


def without_frequent_lines(
    docs: Docs, min_docs: int, reference_docs: Docs | None = None
) -> list[tuple]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs if reference_docs is None else reference_docs:
        for line in lower(text).split("\n"):
            if line.strip(WHITESPACE) and doc_id is not None:
                doc_ids_by_line[line.strip(WHITESPACE)].add(doc_id)
    results = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[lower(line).strip(WHITESPACE)]) < min_docs
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def build_shingle_sets(docs: Docs, shingle_size: int) -> dict[int, frozenset]:
    words_by_doc = {doc_id: split_words(lower(text)) for doc_id, text in docs}
    return {
        doc_id: frozenset(
            build_ngrams(words, min(shingle_size, len(words))) if words else ()
        )
        for doc_id, words in words_by_doc.items()
    }


def find_similar_pairs(shingle_sets: dict[int, frozenset], percent: int) -> list[tuple]:
    pairs = []
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if left_set and 100 * min(len(left_set), len(right_set)) >= percent * max(
            len(left_set), len(right_set)
        ):
            intersection_size = len(left_set & right_set)
            if 100 * intersection_size >= percent * (
                len(left_set) + len(right_set) - intersection_size
            ):
                pairs.append(
                    (
                        left_id,
                        right_id,
                        intersection_size,
                        len(left_set) + len(right_set) - intersection_size,
                    )
                )
    return pairs


def components(docs: Docs, shingle_size: int, percent: int) -> list[tuple]:
    shingle_sets = build_shingle_sets(docs, shingle_size)
    component_by_doc = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _, _ in find_similar_pairs(shingle_sets, percent):
        if component_by_doc[left_id] is not component_by_doc[right_id]:
            merged = component_by_doc[left_id] | component_by_doc[right_id]
            component_by_doc.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(component_by_doc[doc_id]))
        for doc_id in shingle_sets
    ]


def without_repeated_windows(docs: Docs, window_size: int) -> list[tuple]:
    first_doc_by_window = {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        for window in build_ngrams(split_words(text), window_size):
            first_doc_by_window.setdefault(window, doc_id)
    results = []
    for doc_id, text in docs:
        words = split_words(text)
        starts = [
            start
            for start, window in enumerate(build_ngrams(words, window_size))
            if first_doc_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (doc_id, " ".join(retained_words), len(words), len(removed_positions))
        )
    return results


def compute_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    window_counts = Counter(build_ngrams(words, 8))
    repeated_positions = {
        start + offset
        for start, window in enumerate(build_ngrams(words, 8))
        if window_counts[window] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    is_low_quality = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        is_low_quality,
    )


class KneserNey:
    """An in-memory n-gram language model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int, min_count: int) -> None:
        self.order, self.min_count = order, min_count
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter()
            for ngram, count in self.counts[size + 1].items():
                self.counts[size][ngram[1:]] += count if ngram[1] == 0 else 1
        self.discounts = {
            size: self._discounts(Counter(ngram_counts.values()))
            for size, ngram_counts in self.counts.items()
        }
        self.totals, self.used = Counter(), Counter()
        for ngram_counts in self.counts.values():
            for ngram, count in ngram_counts.items():
                self.totals[ngram[:-1]] += count
                self.used[ngram[:-1]] += self._discounted(ngram)

    def grams(self, text: str | None) -> list[tuple]:
        return build_ngrams(
            [0] * (self.order - 1) + split_words(text) + [1], self.order
        )

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.counts[1]) + 1)
        )
        total = self.totals[ngram[:-1]]
        return (
            (
                self._discounted(ngram)
                + (total - self.used[ngram[:-1]]) * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    def perplexity(self, text: str | None) -> float:
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))

    def _discounted(self, ngram: tuple) -> float:
        count = self.counts[len(ngram)][ngram]
        return (
            count - self.discounts[len(ngram)][min(count, 3) - 1]
            if count >= self.min_count
            else 0
        )

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return discounts
        return [0.5, 1.0, 1.5]
