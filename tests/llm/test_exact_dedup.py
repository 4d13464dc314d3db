from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cornerlot.llm import exact_dedup, queries, queries_sql
from cornerlot.llm.exact_dedup import mark_exact_duplicates, assign_content_ids
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "keep_id", "group_size", "kept")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: max((n for n in ids if n is not None), default=None)
        for text, ids in groups.items()
    }
    return [
        (
            n,
            text,
            keep_ids[text or ""],
            len(groups[text or ""]),
            n == keep_ids[text or ""],
        )
        for n, text in rows
    ]


def test_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir),
        data_dir,
        queries_sql.EXACT_DUPLICATES,
    )


def test_handles_edge_cases_hot_keys_and_shared_blocks(spark):
    similar_texts = [
        "abcd" * 4,
        "abcd" * 3,
        "abcd" * 3 + "abc",
        "abcd" * 3 + "abcD",
        "abcdefgh",
        "efghabcd",
        "abcd",
        "abcd\x00",
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *similar_texts] * 2 + ["one very common text"] * 500, -3
        )
    )
    rows += [
        (None, "abcd"),
        (None, "no id"),
        (7, "same id"),
        (7, "same id"),
        (7, "other text"),
    ]
    marked_df = mark_exact_duplicates(
        with_clashing_columns(create_documents_df(spark, rows)), block_bytes=4
    )
    assert_same_rows(
        marked_df.filter("key = 'own' AND name = 'own' AND _key = 'own'").select(
            *RESULT_COLUMNS
        ),
        brute_force(rows),
    )


def test_routing_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_route", lambda value: F.xxhash64(value) % 2)
    rows = [(n, f"text number {n % 150}") for n in range(400)]
    assert_same_rows(
        mark_exact_duplicates(create_documents_df(spark, rows), block_bytes=8).select(
            *RESULT_COLUMNS
        ),
        brute_force(rows),
    )


def test_distinguishes_long_texts_differing_in_last_byte(spark):
    prefix = generate_prose(1, 60_000)
    marked_df = mark_exact_duplicates(
        create_documents_df(
            spark, [(1, prefix + "a"), (2, prefix + "b"), (3, prefix + "a")]
        ),
        2**16,
    )
    assert_same_rows(marked_df.select("doc_id", "keep_id"), [(1, 3), (2, 2), (3, 3)])


def test_content_ids_do_not_depend_on_partitioning(spark):
    docs = create_documents_df(spark, [(n, f"text {n % 40}") for n in range(100)])
    single_partition_rows, multi_partition_rows = (
        assign_content_ids(docs.repartition(num_partitions), 4).collect()
        for num_partitions in (1, 5)
    )
    assert sorted(single_partition_rows) == sorted(multi_partition_rows)


def test_handles_empty_table_and_rejects_invalid_block_size(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="block_bytes"):
        mark_exact_duplicates(create_documents_df(spark, []), block_bytes=0)
