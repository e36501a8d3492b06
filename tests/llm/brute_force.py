"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations, groupby


def digest(value):
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items, length):
    """Return all n-grams of size `length`. A shorter, non-empty input yields one n-gram."""
    count = max(len(items) - length + 1, 1) if items else 0
    return [tuple(items[start : start + length]) for start in range(count)]


def benchmark_overlap(docs, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in ngrams(tokenize(text), 10):
            ngram_index[ngram].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        tokens = tokenize(text)
        hit_positions = set()
        hit_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if ids := ngram_index.get(tuple(tokens[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    hit_ids |= {str(hit_id) for hit_id in ids if hit_id is not None}
        yield doc_id, len(tokens), len(hit_positions), len(hit_ids), digest(
            ",".join(sorted(hit_ids))
        ), bool(hit_positions)


def find_similar_pairs(docs, percent=75):
    """Return each row's shingle set and the Jaccard similarity of matching row index pairs."""
    shingles = [set(ngrams(words(lower(text)), 5)) for _, text in docs]
    pairs = {}
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and 100 * min_size >= percent * max_size
            and None not in (docs[a][0], docs[b][0])
        ):
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                pairs[a, b] = overlap / (min_size + max_size - overlap)
    return shingles, pairs


def near_duplicates(docs, percent=75):
    shingle_sets, pairs = find_similar_pairs(docs, percent)
    cluster_ids = {doc_id: doc_id for doc_id, _ in docs}
    for a, b in pairs:
        low, high = sorted((cluster_ids[docs[a][0]], cluster_ids[docs[b][0]]))
        if low != high:
            cluster_ids = {
                key: low if value == high else value
                for key, value in cluster_ids.items()
            }
    return [
        (doc[0], len(shingles), cluster_ids[doc[0]])
        for doc, shingles in zip(docs, shingle_sets, strict=True)
    ]


def repeated_passages(docs, width=200):
    texts = [(text or "").encode() for _, text in docs]

    def iter_windows(text):
        return (text[start : start + width] for start in range(len(text) - width + 1))

    counts = Counter(window for text in texts for window in iter_windows(text))
    for (doc_id, _), text in zip(docs, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(iter_windows(text)):
            if counts[window] > 1:
                removal_mask[start : start + width] = b"\1" * width
        deduplicated = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        num_spans = sum(is_removed for is_removed, _ in groupby(removal_mask))
        yield doc_id, len(text), sum(removal_mask), num_spans, digest(deduplicated)


def base_quality_metrics(docs):
    for doc_id, text in docs:
        tokens = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
        counts = Counter(trigrams)
        repeated_positions = {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
        yield (
            doc_id,
            len(tokens),
            sum(map(len, tokens)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
        )


def base_secret_findings(docs):
    keywords = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (
            rf"""(?ai)({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    for doc_id, text in docs:
        findings = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        findings.sort(key=lambda finding: finding[1])
        counts = Counter(kind for kind, _, _ in findings)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        yield doc_id, *(counts[kind] for kind in rules), digest(serialized)


def sentencepiece_round_trip(docs, processor):
    for doc_id, text in docs:
        ids = processor.encode(text or "")
        yield doc_id, len(ids), digest(",".join(map(str, ids))), digest(
            processor.decode(ids)
        )
