"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np


def find_component_roots(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    count = max(len(words) - shingle_size + 1, 1) if words else 0
    return frozenset(b" ".join(words[i : i + shingle_size]) for i in range(count))


def jaccard_components(rows, shingle_size: int, threshold: str) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) for each (doc_id, text) row."""
    docs = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    min_similarity = Fraction(threshold)
    docs_with_id = [
        (doc_id, shingle_set) for doc_id, shingle_set in docs if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(docs_with_id, 2)
        if (overlap := len(x & y))
        and Fraction(overlap, len(x) + len(y) - overlap) >= min_similarity
    ]
    roots = find_component_roots((doc_id for doc_id, _ in docs_with_id), edges)
    return [
        (doc_id, len(shingle_set), roots.get(doc_id)) for doc_id, shingle_set in docs
    ]


def cosine_components(ids, vectors: np.ndarray, threshold: float) -> list[tuple]:
    """Return (vec_id, n_links, component_id) per vector. Vectors must be finite and non-zero."""
    vectors = vectors.astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= threshold) & ~np.eye(len(ids), dtype=bool)
    roots = find_component_roots(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency)))
    )
    return [
        (vec_id, int(degree), roots[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


def remove_repeated_spans(texts, window: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes of each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        c[i : i + window] for c in contents for i in range(len(c) - window + 1)
    )
    results = []
    for content in contents:
        covered = bytearray(len(content))
        for i in range(len(content) - window + 1):
            if window_counts[content[i : i + window]] > 1:
                covered[i : i + window] = b"\1" * window
        remaining = bytes(
            byte for byte, is_covered in zip(content, covered) if not is_covered
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", covered)], remaining)
        )
    return results


def _passes_luhn_check(value: str) -> bool:
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _passes_luhn_check),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def unpack(pieces, limits) -> dict:
    """Assert that packed sequences are contiguous and within limits; return tokens by doc_id."""
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence in groupby(sorted_pieces, key=lambda piece: piece.sequence_id):
        sequence = list(sequence)
        end_offsets = np.cumsum([piece.length for piece in sequence]).tolist()
        assert [piece.offset for piece in sequence] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] <= limits.tokens and len(sequence) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.length == len(piece.ids) // 4 > 0
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    return dict(tokens_by_doc)
