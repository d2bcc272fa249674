"""Naive pure-Python reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_LOWER))


def compute_text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for j in range(3)
            }
        ),
    }


def compute_shingles(text, width):
    words = split_lowercase_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similarity_groups(texts, width, threshold):
    shingles = {doc_id: compute_shingles(text, width) for doc_id, text in texts.items()}
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def is_similar(a, b):
        if not a or denominator * min(len(a), len(b)) < numerator * max(len(a), len(b)):
            return False
        n_shared = len(a & b)
        return denominator * n_shared >= numerator * (len(a) + len(b) - n_shared)

    return find_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )


def find_overlap_span(text, item, window=13, substitutions=2, min_matches=7):
    """Return the first and last word positions in ``text`` that match ``item`` in a window with enough matches."""

    def tokenize(source):
        stripped = (
            "".join(filter(str.isalnum, word.lower()))
            for word in (source or "").split()
        )
        return [word for word in stripped if word]

    text_words = tokenize(text)
    item_words = tokenize(item)
    matches_by_offset = defaultdict(list)
    for text_pos, text_word in enumerate(text_words):
        for item_pos, item_word in enumerate(item_words):
            if text_word == item_word:
                matches_by_offset[text_pos - item_pos].append(text_pos)
    required_matches = max(min(len(item_words), window - substitutions), min_matches)
    spans = [
        (first, last)
        for positions in matches_by_offset.values()
        for first, last in zip(positions, positions[required_matches - 1 :])
        if last - first < window
    ]
    return (
        (min(first for first, _ in spans), max(last for _, last in spans))
        if spans
        else None
    )


def classify_url(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.translate(_LOWER)
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def find_strict_spans(text):
    def passes_luhn(digits):
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    pii_formats = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], [int(char) for char in match[0] if char in string.digits])
    ]


def compute_unigram_scores(training_texts, texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for text in texts:
        tokens = [*split_lowercase_words(text), None]
        yield {
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "base_score": sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            ),
        }
