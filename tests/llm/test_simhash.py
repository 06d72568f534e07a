"""Test SimHash fingerprints, edges and near-duplicate groups against a brute-force reference."""

import random
import re
import string

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tripcast.llm import queries, simhash
from tripcast.llm.components import connected_components
from tripcast.llm.simhash import SimHashSettings

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER_TABLE))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_close_pairs(fingerprints, radius=3):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius).tolist()


def test_group_near_duplicates_matches_brute_force(spark, small_dir):
    rows = sorted(read_parquet_rows(small_dir))
    fingerprints = [fingerprint(row[1]) for row in rows]
    roots = reference_connected_components(
        range(len(rows)), brute_force_close_pairs(fingerprints)
    )
    expected = [
        (row[0], f"{fingerprints[n]:016x}", rows[roots[n]][0])
        for n, row in enumerate(rows)
    ]
    assert_same_rows(
        queries.group_near_duplicates(spark, small_dir).collect(), expected
    )


@pytest.fixture(scope="module")
def walks():
    """Return signed fingerprints from random walks with steps within and beyond the Hamming radius."""
    rng, fingerprints = random.Random(0), set()
    for value in [0, -1, *[rng.getrandbits(64) for _ in range(60)]]:
        for _ in range(25):
            fingerprints.add((value + 2**63) % 2**64 - 2**63)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    return sorted(fingerprints)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(segments=1, tile_size=20),
        SimHashSettings(segments=2, tile_size=5, radius=4),
        SimHashSettings(tile_size=2),
        SimHashSettings(tile_size=2, bucket_size=100),
        SimHashSettings(segments=2, radius=4, bucket_size=1),
    ],
)
def test_tiling_finds_same_components_as_brute_force(spark, walks, settings):
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in walks], "fingerprint long"
    )
    actual = reference_connected_components(
        walks, simhash.find_near_duplicate_edges(fingerprints_df, settings).collect()
    )
    close_pairs = brute_force_close_pairs(walks, settings.radius)
    assert actual == reference_connected_components(
        walks, [(walks[i], walks[j]) for i, j in close_pairs]
    )


def test_bucketing_prunes_most_pairs_and_scales_linearly(spark):
    def count_comparisons(size):
        fingerprints_df = spark.range(size).selectExpr("xxhash64(id) AS fingerprint")
        pairs = simhash.build_tile_pairs(
            fingerprints_df, SimHashSettings(bucket_size=2000)
        )
        return pairs.selectExpr("sum(size(one) * size(other))").first()[0]

    assert count_comparisons(5000) < 0.05 * 5000**2 / 2
    assert count_comparisons(40_000) < 5 * count_comparisons(10_000)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(40)] + [(199, n) for n in range(100, 200)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    expected = reference_connected_components(range(400), edges)
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(roots) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_assigns_fingerprints_and_groups_to_edge_case_rows(odd_docs):
    actual = simhash.find_near_duplicate_groups(odd_docs).collect()
    expected = [
        (doc_id, bits := fingerprint(text), doc_id if bits else 1)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(doc_id, bits % 2**64, group) for doc_id, bits, group in actual], expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    original = generate_text("much copied", 3000)
    duplicates = [
        (None, original),
        (21, original.upper()),
        (20, original + " more"),
        (22, original),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    deduplicated = assert_extra_columns_preserved(
        simhash.keep_one_of_each_group(docs), docs
    )
    expected = {row[:2] for row in EDGE_CASE_ROWS if fingerprint(row[1])} | {
        (1, None),
        duplicates[2],
    }
    assert_same_rows([row[:2] for row in deduplicated], expected)


def test_handles_empty_input(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []
