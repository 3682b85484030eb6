"""Brute-force reference implementations of the operators in plain Python, without sketches, filters or hashing."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

WHITESPACE = " \t\n\x0b\x0c\r"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(items, width):
    """Return all shingles (n-grams) of ``width`` items. A shorter, non-empty sequence forms a single shingle."""
    return [
        tuple(items[i : i + width])
        for i in range(max(len(items) - width + 1, bool(items)))
    ]


def components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}


def find_similar_pairs(sets, threshold):
    """Return all pairs of keys whose sets have an exact Jaccard similarity of at least ``threshold``."""
    inverted_index = defaultdict(list)
    threshold = Fraction(str(threshold))
    for key, elements in sets.items():
        for element in elements:
            inverted_index[element].append(key)
    intersection_sizes = Counter(
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    )
    numerator, denominator = threshold.as_integer_ratio()
    return [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if n * denominator >= numerator * (len(sets[a]) + len(sets[b]) - n)
    ]


def near_duplicates(docs, width, threshold):
    shingle_sets = {
        doc_id: set(runs(split_words((text or "").translate(_LOWER)), width))
        for doc_id, text in docs
    }
    roots = components(shingle_sets, find_similar_pairs(shingle_sets, threshold))
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


def dedup_lines(docs, width=7, threshold=0.8):
    lines = {doc_id: (text or "").split("\n") for doc_id, text in docs}
    trimmed = {
        (doc_id, i): line.strip(WHITESPACE)
        for doc_id in lines
        for i, line in enumerate(lines[doc_id])
    }
    shingle_sets = {
        line_key: set(runs(line, width)) for line_key, line in trimmed.items() if line
    }
    roots = components(shingle_sets, find_similar_pairs(shingle_sets, threshold))
    result = []
    for doc_id, text in dict(docs).items():
        deduped_lines = [
            line
            for i, line in enumerate(lines[doc_id])
            if roots.get((doc_id, i), (doc_id, i)) == (doc_id, i)
        ]
        result.append(
            (
                doc_id,
                None if text is None else "\n".join(deduped_lines),
                len(lines[doc_id]) - len(deduped_lines),
            )
        )
    return result


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeat > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def contamination(docs, items, width=10):
    """Yield each document's ID, word count, contaminated word positions and matching benchmark item IDs."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    item_ids_by_shingle = defaultdict(set)
    for item_id, text in items:
        for shingle in runs(tokenize(text), width):
            item_ids_by_shingle[shingle] |= set() if item_id is None else {str(item_id)}
    lengths = {len(shingle) for shingle in item_ids_by_shingle}
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if (shingle := tuple(words[i : i + length])) in item_ids_by_shingle:
                    hit_positions.update(range(i, i + length))
                    item_ids |= item_ids_by_shingle[shingle]
        yield doc_id, len(words), hit_positions, sorted(item_ids)


def _passes_luhn(digits):
    doubled = (
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(map(int, digits[::-1]))
    )
    return sum(doubled) % 10 == 0


def _extract_digits(match):
    return re.sub("[^0-9]", "", match[0])


PERSONAL_DATA_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def spans(text, detectors):
    detected_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(detected_spans, key=lambda span: span[1])


def span_report(doc_id, text, detectors):
    detected_spans = spans(text, detectors)
    counts = (sum(span[0] == kind for span in detected_spans) for kind in detectors)
    return (
        doc_id,
        *counts,
        sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in detected_spans)
        ),
    )


def maximal_conversations(turns):
    """Return the (role, text) lists that are not a prefix of a longer conversation, keyed by their smallest ID.

    Assumes that turn numbers are unique within a conversation.
    """
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(set(turns)):
        conversations[conv_id].append((role, text))
    return {
        conv_id: messages
        for conv_id, messages in conversations.items()
        if not any(
            other_messages[: len(messages)] == messages
            and (len(other_messages) > len(messages) or other_id < conv_id)
            for other_id, other_messages in conversations.items()
        )
    }
