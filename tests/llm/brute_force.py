"""Brute-force reference implementations for validating the distributed corpus operators."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import tokenizers
import xxhash

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@cache
def library_tokenizer(name: str = "word_bpe_49k.json") -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return sum(
        (2 * bits.count("1") > len(hashes)) << 63 - bit_index
        for bit_index, bits in enumerate(zip(*hashes))
    )


def components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> set[frozenset[int]]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return {frozenset(component) for component in component_by_node.values()}


def hamming_groups(
    fingerprints: Iterable[int], max_distance: int = 3
) -> set[frozenset[int]]:
    nodes = set(fingerprints)
    return components(
        nodes,
        [
            (a, b)
            for a in nodes
            for b in nodes
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def simhash_clusters(rows: Sequence[tuple]) -> list[tuple]:
    """Map each (doc_id, text) row to (doc_id, unsigned fingerprint, minimum doc_id in its cluster)."""
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    min_id_by_fingerprint = {}
    for cluster in hamming_groups(fingerprint for _, fingerprint in doc_fingerprints):
        ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in cluster and doc_id is not None
        ]
        min_id_by_fingerprint.update(dict.fromkeys(cluster, min(ids, default=None)))
    return [
        (doc_id, fingerprint, min_id_by_fingerprint[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def smith_waterman(item: Sequence, passage: Sequence) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def find_known_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, (text or "").translate(ASCII_LOWER), 2, 6),
        ("access", "AKIA[A-Z0-9]+", text or "", 0, 20),
        ("hex", "[0-9a-f]+", text or "", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, search_text, group, min_length in rules
        for match in re.finditer(pattern, search_text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
