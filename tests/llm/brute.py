"""Brute-force reference implementations used to verify the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def find_connected_components(ids, edges):
    """Map each node ID to (smallest ID in its connected component, degree)."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    degree = Counter(node for edge in edges for node in edge)
    return {node: (find_root(node), degree[node]) for node in ids}


def find_near_duplicates(texts_by_id, shingle_size, threshold_pct):
    """Cluster texts by Jaccard similarity into (ID, shingle count, component ID, degree) rows."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts_by_id.items()):
        tokens = words(text)
        count = max(len(tokens) - shingle_size + 1, min(len(tokens), 1))
        shingles[doc_id] = {tuple(tokens[i : i + shingle_size]) for i in range(count)}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), *node_info)
        for doc_id, node_info in find_connected_components(shingles, edges).items()
    )


def near_duplicate_vectors(vectors, labels, threshold):
    """Cluster same-label vectors by cosine similarity into (index, component ID, degree) rows."""
    vectors = np.asarray(vectors, np.float64)
    labels = np.asarray(labels)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_match = np.triu(
        (normalized @ normalized.T >= threshold) & (labels[:, None] == labels), 1
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(is_match).tolist()
    )
    return sorted((vec_id, *node_info) for vec_id, node_info in components.items())


def remove_duplicate_spans(texts_by_id, width):
    """Remove repeated `width`-byte windows and return (ID, removed spans, remaining bytes) rows."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts_by_id.items()):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                mask[i : i + width] = b"\1" * width
            seen.add(data[i : i + width])
        spans = [
            {"start": m.start(), "length": len(m[0])} for m in re.finditer(b"\1+", mask)
        ]
        rows.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, masked in zip(data, mask) if not masked),
            )
        )
    return rows
