"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import regex


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def ngrams(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def shingle_set(text, width=5):
    words = split_lowercase_words(text)
    return frozenset(ngrams(words, min(width, len(words))) if words else ())


def jaccard_links(sets, percent=75):
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by set indices."""
    links = {}
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            links[i, j] = intersection_size / union_size
    return links


def jaccard_components(rows, width=5, percent=75):
    sets = [shingle_set(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in jaccard_links(sets, percent):
        merged = components[i] | components[j]
        for member in merged:
            components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(rows, sets, min_ids)
    ]


def remove_repeated_substrings(texts, min_bytes=100):
    """Return (byte count, removed spans, remaining bytes) for each text, given in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                len(data),
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results


def base_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = ngrams(words, 5)
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, gram in enumerate(windows)
        if counts[gram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def unigram_scores(texts, held_out):
    """Return (token count, in-vocabulary count, training token count, log probability) per text."""
    tokenized_texts = [[*split_lowercase_words(text), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_texts, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for tokens in tokenized_texts
    ]


def ppm_bits(training_texts, text, order):
    """Compute the PPM code length (method C with exclusion), one byte and one context at a time."""
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for gram in ngrams(b" " * order + training_text.encode(), order + 1):
            for backoff in range(order + 1):
                counts_by_context[gram[backoff:-1]][gram[-1]] += 1
    bits = 0.0
    for gram in ngrams(b" " * order + text.encode(), order + 1):
        excluded = set()
        for backoff in range(order + 1):
            candidates = {
                b: n
                for b, n in counts_by_context[gram[backoff:-1]].items()
                if b not in excluded
            }
            if candidates:
                denominator = sum(candidates.values()) + len(candidates)
                bits -= math.log2(
                    candidates.get(gram[-1], len(candidates)) / denominator
                )
            if gram[-1] in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(257 - len(excluded))
    return bits


def benchmark_overlaps(rows, items, window=13, max_substitutions=2, min_words=7):
    """Return (doc_id, item_id, matched windows, min substitutions, start word, end word) per overlap."""

    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    overlaps = []
    for item_id, item_text in set(items):
        width = min(window, len(tokenize(item_text)))
        max_distance = max_substitutions if width == window else 0
        for doc_id, text in set(rows) if width >= min_words else ():
            doc_windows = ngrams(tokenize(text), width)
            matches = [
                (item_start, distance, doc_start)
                for item_start, item_window in enumerate(
                    ngrams(tokenize(item_text), width)
                )
                for doc_start, doc_window in enumerate(doc_windows)
                if (distance := sum(map(str.__ne__, item_window, doc_window)))
                <= max_distance
            ]
            if matches:
                item_starts, distances, doc_starts = zip(*matches)
                span = min(doc_starts), max(doc_starts) + width
                overlaps.append(
                    (doc_id, item_id, len(set(item_starts)), min(distances), *span)
                )
    return overlaps


def shard_loads(sizes, n_shards):
    """Assign groups one at a time, largest first, to the least-loaded shard.

    Returns the shard loads and, for each distinct size, the number of groups assigned to each shard.
    """
    loads, assignment_counts = [0] * n_shards, []
    for size, groups in groupby(sorted(sizes, reverse=True)):
        assignment_counts.append(Counter())
        for _ in groups:
            shard = loads.index(min(loads))
            loads[shard] += size
            assignment_counts[-1][shard] += 1
    return loads, assignment_counts
