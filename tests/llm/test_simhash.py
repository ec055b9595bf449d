import random

import numpy as np
import pytest
import xxhash

from tests.llm.support import DOCS_SCHEMA, frame, generate_text, generate_words
from tests.support import collect_rows
from tickweave.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_tile_edges,
    find_near_duplicate_groups,
    find_spanning_edges,
)


def reference_fingerprint(words):
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_components(fingerprints, radius):
    return find_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if distance(a, b) <= radius
        ],
    )


@pytest.mark.parametrize(
    ("text", "words"),
    [
        (None, []),
        (" \t\r\n\v\f", []),
        ("One", ["one"]),
        ("ÉA b\x1fc  D", ["Éa b\x1fc", "d"]),
        ("a b c d e", list("abcde")),
        ("a\va\fa a a a b c", list("aaaaaabc")),
        pytest.param(
            generate_text(1, 70_000), generate_words(1, 70_000), id="very long"
        ),
    ],
)
def test_fingerprint_matches_reference_implementation(text, words):
    assert fingerprint(text) % 2**64 == reference_fingerprint(words)


@pytest.mark.parametrize("radius", [0, 4])
def test_tiling_preserves_connected_components(spark, radius):
    rng, fingerprints = random.Random(3), set()
    for value in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))):
        for _ in range(12):
            fingerprints.add(value - (value >> 63 << 64))
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
    edges = collect_rows(
        find_spanning_edges(
            frame(spark, [(value,) for value in fingerprints], "fingerprint long"),
            radius,
            20,
        )
    )
    assert find_components(fingerprints, edges) == reference_components(
        fingerprints, radius
    )


def test_dense_cluster_yields_spanning_tree_instead_of_all_pairs():
    cluster = np.array([1 << a | 1 << b for a in range(63) for b in range(a)])
    assert len(find_tile_edges([cluster], 4)[0]) == len(cluster) - 1


def test_groups_match_brute_force_comparison(spark):
    texts = [
        f"{generate_text(n // 4, 400)} {generate_text(-n, n % 4 * 3)}"
        for n in range(60)
    ]
    texts += [texts[7]] * 300 + [None, "", " "]
    fingerprints = [fingerprint(text) for text in texts]
    components = reference_components(set(fingerprints), 4)
    expected = [
        (n, value, min(map(fingerprints.index, components[value])))
        for n, value in enumerate(fingerprints)
    ]
    assert any(len(group) > 1 for group in components.values())
    assert (
        collect_rows(
            find_near_duplicate_groups(
                frame(spark, list(enumerate(texts))), tile_size=4
            )
        )
        == expected
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    a, b, c = (generate_text(seed, 50) for seed in "abc")
    rows = [
        (None, a),
        (5, a, "kept", "too"),
        (5, a, "kept", "too"),
        (9, a),
        (9, b),
        (None, c),
        (None, c),
    ]
    docs_df = frame(
        spark,
        rows,
        f"{DOCS_SCHEMA}, _key string, fingerprint string, component_id string, _copy string",
    )
    groups = collect_rows(find_near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (9, 5),
        (9, 9),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text", "_key") == [
        (None, c, None),
        (5, a, "kept"),
        (9, b, None),
    ]


def test_handles_empty_input(spark):
    assert collect_rows(drop_near_duplicates(frame(spark, []))) == []
