import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cornerlot.llm import queries
from cornerlot.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    simhash_groups,
)
from cornerlot.llm.tables import load
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
)


def reference_fingerprint(text, size=3):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_close_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprint_matches_reference_implementation(size):
    for text in (
        *EDGE_CASE_TEXTS[1:],
        "A b\vC\fÉ d e",
        "x x x x x y",
        generate_prose(1, 4),
        generate_prose(2, 40_000),
    ):
        assert fingerprint(text.encode(), size) % 2**64 == reference_fingerprint(
            text, size
        )


def test_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in load(spark, data_dir, "documents").collect()
    }
    component_ids = reference_connected_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 1), (1, 1), (2, 1), (2, 4), (2, 1000), (3, 3)]
)
def test_edges_form_same_components_as_brute_force_pairs(spark, distance, bucket_rows):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(500):
        value = (
            rng.choice(sorted(fingerprints))
            if rng.random() < 0.95
            else rng.getrandbits(64)
        )
        for bit in rng.sample(
            range(64) if rng.random() < 0.5 else range(56, 64), rng.randint(1, 4)
        ):
            value ^= 1 << bit
        fingerprints.add((value + 2**63) % 2**64 - 2**63)
    fingerprints_df = spark.createDataFrame(
        list(zip(fingerprints)), "fingerprint BIGINT"
    )
    edges = collect_rows(
        find_near_duplicate_edges(fingerprints_df, distance, bucket_rows)
    )
    pairs = find_close_pairs({value: value for value in fingerprints}, distance)
    assert {edge[::-1] for edge in edges} <= set(pairs)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_skewed_bucket_avoids_quadratic_edge_count(spark):
    skewed_df = spark.range(2**12).selectExpr("id AS fingerprint")
    assert find_near_duplicate_edges(skewed_df, 2, 32).count() <= 12 * 2**12


def test_keeps_one_row_per_group_for_edge_case_rows(spark, any_limits):
    long_text = generate_prose(3, 5000)
    rows = [(n, f"{long_text} {n % 30}") for n in range(100, 400)] + [
        (None, long_text.encode().upper().decode())
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, generate_prose(4, 50)),
        (4, generate_prose(4, 50)),
        (4, generate_prose(5, 50)),
        (None, generate_prose(6, 50)),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "root"),
        [(n, "own") for n in (None, 1, 4, 4, 100)],
    )
    group_sizes = simhash_groups(docs).groupBy("component_id").count()
    assert_same_rows(group_sizes, [(100, 301), (1, 3), (4, 3), (None, 1)])


def test_empty_table(spark):
    assert simhash_groups(create_documents_df(spark, [])).collect() == []
