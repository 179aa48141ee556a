"""Brute-force reference implementations of the corpus operators, for small tables."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def ngrams(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def quality_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = ngrams(tokens, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the remainder."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget - sum(capped.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def find_overlaps(docs, items, length=13):
    """Yield the id, word count, matched word positions and sorted matching item ids for each (id, text) row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize_words(text):
            for ngram in ngrams(tokens, min(length, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        tokens = tokenize_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(ngrams(tokens, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(tokens), sorted(hit_positions), sorted(
            map(str, matched_item_ids)
        )


def shingles(text, length=5):
    tokens = words((text or "").lower())
    return frozenset(ngrams(tokens, min(length, len(tokens))) if tokens else [])


def links(docs, threshold=0.8):
    """Return the Jaccard similarity of each pair of (id, text) rows that meets the threshold, keyed by sorted ids."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    similarity = {
        (a, b): count / (len(shingle_sets[a]) + len(shingle_sets[b]) - count)
        for (a, b), count in intersection_sizes.items()
    }
    return {pair: value for pair, value in similarity.items() if value >= threshold}


def find_duplicate_clusters(docs, threshold=0.8):
    """Return each (id, text) row's id, its connected component's minimum id, its degree and whether it has that id."""
    edges = links(docs, threshold)
    cluster_ids = {doc_id: doc_id for doc_id, _ in docs}
    while unmerged_edges := [
        (a, b) for a, b in edges if cluster_ids[a] != cluster_ids[b]
    ]:
        for a, b in unmerged_edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degree = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, root, degree[doc_id], doc_id == root)
        for doc_id, root in cluster_ids.items()
    ]


def remove_repeated_lines(docs, length=3):
    """Yield the id, deduplicated text, line count and removed line numbers for each (id, text) row, in id order."""
    seen = set()
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        lines, removed = [] if text is None else text.split("\n"), set()
        for line_numbers in ngrams(
            [number for number, line in enumerate(lines) if words(line)], length
        ):
            window = tuple(lines[number] for number in line_numbers)
            if window in seen:
                removed.update(line_numbers)
            seen.add(window)
        remaining_text = "\n".join(
            line for number, line in enumerate(lines) if number not in removed
        )
        yield doc_id, None if text is None else remaining_text, len(lines), sorted(
            removed
        )


def remove_repeated_passages(docs, length=50):
    """Yield the id, word count, removed positions and remaining words for each (id, text) row, in id order."""
    first_doc_by_ngram = {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        tokens, removed = words(text), set()
        for start, ngram in enumerate(ngrams(tokens, length)):
            if first_doc_by_ngram.setdefault(" ".join(ngram), doc_id) < doc_id:
                removed.update(range(start, start + length))
        yield doc_id, len(tokens), sorted(removed), [
            word for position, word in enumerate(tokens) if position not in removed
        ]
