"""Compare SimHash fingerprints and near-duplicate groups with brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gaugeworks.llm import queries
from gaugeworks.llm.simhash import (
    build_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    id_order,
    make_edge_case_rows,
    make_clean_text,
    table,
    to_sorted_tuples,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    words = make_clean_text(1, 900).split()
    edited_rows = [
        (100 + n, " ".join([*words[:n], "changed", *words[n + 1 :]])) for n in range(30)
    ]
    rows = make_edge_case_rows() + edited_rows
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    component_ids = {
        fp: min(
            (
                row[0]
                for row, row_fp in zip(rows, fingerprints)
                if row_fp in components[fp]
            ),
            key=id_order,
        )
        for fp in fingerprints
    }
    actual = find_near_duplicates(table(spark, rows)).collect()
    assert to_sorted_tuples(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == to_sorted_tuples(
        (row[0], fp, component_ids[fp]) for row, fp in zip(rows, fingerprints)
    )
    assert max(map(len, components.values())) > 3


@pytest.mark.parametrize(
    "distance, crowded", [(0, 9), (1, 3), (2, 3), (2, 999), (3, 3), (3, 999)]
)
def test_index_preserves_connectivity_in_dense_and_sparse_regions(
    spark, distance, crowded
):
    rng, fingerprints = random.Random(distance), set()
    for centre in [rng.getrandbits(64) for _ in range(150)]:
        for num_flips in range(5):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
            )
    fingerprints.update(rng.getrandbits(16) << 48 for _ in range(250))
    nodes = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    edges = build_similarity_edges(
        spark.createDataFrame(zip(nodes), "node long"), distance, crowded
    ).collect()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(
        nodes, find_pairs_within_distance(nodes, distance)
    )


def test_dedup_keeps_one_complete_row_per_group(spark):
    text = make_clean_text(1)
    rows = [(5, text), (4, text.upper()), (4, text.upper()), (None, text)]
    rows += [(4, "else"), (None, None)]
    expected_df = table(spark, [(4, text.upper()), (4, "else"), (None, None)])
    assert to_sorted_tuples(
        drop_near_duplicates(table(spark, rows))
    ) == to_sorted_tuples(expected_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_query_formats_fingerprints_as_sixteen_hex_digits(spark, tmp_path):
    table(spark, [(1, None), (2, "one two")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_sorted_tuples(queries.report_near_duplicates(spark, str(tmp_path))) == [
        (1, "0" * 16, 1),
        (2, f"{reference_simhash('one two'):016x}", 2),
    ]
