"""Tests for SimHash, covering masks and connected components, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from basketlens.llm import queries, simhash
from basketlens.llm.components import connected_components
from basketlens.llm.simhash import SimHashSettings
from basketlens.sources.small import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, read_sample_texts
from tests.support import collect_sorted_tuples


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def brute_force_simhash_groups(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_masks_cover_all_bit_differences_within_radius(radius):
    bits = [1 << bit for bit in range(64)]
    uncovered = np.fromiter(map(sum, combinations(bits, radius)), np.uint64)
    for mask in np.array(simhash.build_covering_masks(radius)).view(np.uint64):
        assert mask.bit_count() >= 32
        uncovered = uncovered[uncovered & mask != 0]
    assert len(uncovered) == 0


def test_grouping_matches_brute_force_with_skewed_buckets_and_chains(
    spark, with_options, tiny_limits
):
    with_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(3)

    def flip_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    chain = [rng.getrandbits(64)]
    for step in range(150):
        chain.append(flip_bits(chain[-1], 5 if step % 50 == 49 else 4))
    centre = rng.getrandbits(64)
    values = (
        chain
        + [flip_bits(centre, rng.randint(0, 9), bit_width=20) for _ in range(250)]
        + [centre] * 200
    )
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    fingerprints_df = create_small_dataframe(
        spark,
        zip(fingerprints, np.array(values, np.uint64).view(np.int64)),
        "doc_id long, fingerprint long",
    )
    grouped_df = simhash.group_fingerprints(
        fingerprints_df, SimHashSettings(block_size=3)
    )
    assert collect_by_doc_id(grouped_df, "component_id") == brute_force_simhash_groups(
        fingerprints
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    shuffled_nodes = random.Random(4).sample(range(100, 200), 100)
    edges = [(node + 1, node) for node in range(60)] + [
        (node, 300) for node in range(301, 400)
    ] * 2
    edges += [
        (max(pair), min(pair)) for pair in zip(shuffled_nodes, shuffled_nodes[1:])
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_small_dataframe(spark, edges, "node long, parent long"),
        links_per_task=50,
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_sample_texts(data_dir).items()
    }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_simhash_groups(fingerprints).items()
    }
    assert (
        collect_by_doc_id(
            queries.near_duplicates(spark, data_dir), "fingerprint", "component_id"
        )
        == expected
    )


def test_simhash_matches_reference_on_edge_case_texts():
    for text in [*EDGE_CASE_TEXTS.values(), "A\x0bB\x1cC\xa0D\x85É", "a b c d a b c d"]:
        assert simhash.simhash((text or "").encode(), 4) % 2**64 == reference_simhash(
            text
        )


def test_deduplicates_null_and_blank_documents(odd_docs, no_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_by_doc_id(deduplicated_df, "text") == {
        doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id not in (2, 3)
    }
    assert simhash.find_near_duplicate_groups(no_docs).isEmpty()
