import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from furrow.llm import bk_tree, components, simhash
from furrow.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    generate_prose,
)


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) & (2**64 - 1)).bit_count()


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_clusters(fingerprints, radius=2):
    edges = [
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(n):
    """Generate distinct fingerprints from five random ones by repeatedly flipping 1-3 bits."""
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def make_near_duplicates():
    rows = [(i, generate_prose(i % 4, 400) + " tail" * (i // 4)) for i in range(40)]
    return [
        *rows,
        (50, generate_prose(0, 400).replace(" ", " \t")),
        (51, generate_prose(51, 30_000)),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(monkeypatch, radius):
    monkeypatch.setattr(bk_tree, "VISITS_PER_STEP", 64)
    nodes = generate_clustered_fingerprints(300)
    tree_sizes = np.array([1, 120, len(nodes) - 121])
    edges = bk_tree.build_trees(nodes, tree_sizes)
    batches = bk_tree.search(
        nodes, edges, tree_sizes, np.tile(nodes, 3), [len(nodes)] * 3, radius
    )
    actual = sorted(pair for a, b in batches for pair in zip(a.tolist(), b.tolist()))
    fingerprints = nodes.tolist()
    assert actual == [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= radius
    ]


def test_connected_components_on_chain_and_star_graphs(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_STEP", 30)
    chain = random.Random(5).sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(700, 1100) if leaf != 900),
    ]
    edges += [(n, n + 1) for n in range(200, 260)] + edges[:10]
    roots = connected_components(spark.createDataFrame(edges, "x LONG, y LONG"))
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sort_rows(roots.collect()) == sorted(
        p for p in expected.items() if p[0] != p[1]
    )


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0], ids=["broadcast", "shuffled"])
def test_bucket_splitting_preserves_connectivity(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 4)
    monkeypatch.setattr("furrow.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    fingerprints = generate_clustered_fingerprints(400).tolist()
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint LONG")
    edges = simhash.find_near_duplicate_edges(df, 2).collect()
    assert reference_connected_components(fingerprints, edges) == brute_force_clusters(
        fingerprints
    )


def test_fingerprints_and_components_match_brute_force(spark):
    rows = make_near_duplicates()
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = brute_force_clusters([value for _, value in doc_fingerprints])
    assert len(set(clusters.values())) < len(clusters)

    def get_component_id(value):
        ids = [
            i
            for i, other in doc_fingerprints
            if clusters[other] == clusters[value] and i is not None
        ]
        return min(ids, default=None)

    actual = simhash.find_near_duplicates(
        documents(spark, rows, ["fingerprint", "leader", "root"])
    )
    assert sort_rows(actual.collect()) == sort_rows(
        (i, value, get_component_id(value)) for i, value in doc_fingerprints
    )


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = make_near_duplicates()
    docs = documents(spark, rows, ["row", "row_id", "fingerprint"])
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    clusters = brute_force_clusters([fingerprint(text) for _, text in rows])
    min_id_by_cluster = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        min_id_by_cluster.setdefault(clusters[fingerprint(text)], doc_id)
    actual = [
        (clusters[fingerprint(row.text)], row.doc_id)
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual) == sorted(min_id_by_cluster.items())


def test_large_duplicate_cluster_does_not_skew_partitions(spark, as_if_large):
    rows = [(i, generate_prose(0, 30)) for i in range(600)] + [
        (600, generate_prose(600, 30))
    ]
    actual = simhash.find_near_duplicates(documents(spark, rows))
    actual = actual.selectExpr("component_id", "spark_partition_id() AS task").collect()
    assert Counter(row.component_id for row in actual) == {0: 600, 600: 1}
    assert max(Counter(row.task for row in actual).values()) < 300


def test_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
