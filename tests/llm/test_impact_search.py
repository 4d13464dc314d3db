import numpy as np
import pytest

from cornerlot.llm import queries, queries_sql
from cornerlot.llm.impact_search import ImpactIndex, _Shard
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_clashing_columns


def create_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "id BIGINT, vector ARRAY<BIGINT>")


def brute_force(rows, query_rows, k, skip_own_id):
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in rows
            if not (skip_own_id and n == query_id)
        ]
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scored)[:k], 1)
        )


def test_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir),
        data_dir,
        queries_sql.NEAREST_EMBEDDINGS,
    )


@pytest.mark.parametrize(
    ("spread", "skip_own_id"), [(1, True), (40, False), (10**8, True)]
)
def test_handles_ties_duplicates_and_edge_cases_across_shards_and_blocks(
    spark, spread, skip_own_id
):
    rng = np.random.default_rng(spread)
    vectors = (
        np.rint(rng.normal(0, spread, (900, 8)) * (rng.random((900, 8)) < 0.7))
        .astype(int)
        .tolist()
    )
    rows = list(
        enumerate([[], [0] * 8, [3], [1] * 11, *vectors, *[vectors[0]] * 450], -2)
    )
    invalid_rows = [
        (None, [1]),
        (5000, None),
        (5001, [1, None]),
        (5002, [2**40]),
        (0, [4]),
        rows[7],
    ]
    vectors_df = with_clashing_columns(create_vectors_df(spark, rows + invalid_rows))
    index = ImpactIndex.build(vectors_df, shard_components=6000)
    result_df = index.search(
        vectors_df.filter("id < 40 OR id >= 5000"), 4, skip_own_id, block_components=200
    )
    assert index.shards == 3
    assert_same_rows(result_df, brute_force(rows, rows[:42], 4, skip_own_id))


def test_prunes_most_vectors_before_rescoring(spark):
    vectors = np.rint(np.random.default_rng(0).normal(0, 30, (4000, 32))).astype(
        np.int64
    )
    shard = _Shard(
        ImpactIndex.build(
            create_vectors_df(spark, enumerate(vectors.tolist()))
        ).table.toArrow()
    )
    assert [abs(impact) for impact in shard.impacts] == sorted(
        map(abs, shard.impacts), reverse=True
    )
    shard.stages[-1] = None
    for query_index, candidates in shard.possible_members(vectors[:50], 5):
        assert len(candidates) <= 160 and set(
            np.argsort(shard.vectors @ vectors[query_index])[-5:]
        ) <= set(candidates)


def test_handles_small_inputs_empty_inputs_and_non_finite_components(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [0.0, 0.0]),
        (50, [float("nan"), 1.0]),
        (2, [float("inf"), 1.0]),
        (100, None),
        (3, [1e30, 1.0]),
    ]
    spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_same_rows(queries.nearest_embeddings(spark, str(tmp_path)), [(0, 1, 1, 0)])
    empty_df = create_vectors_df(spark, [])
    zero_vector_df = create_vectors_df(spark, [(1, [0])])
    assert ImpactIndex.build(empty_df).search(zero_vector_df, 3).collect() == []
    assert ImpactIndex.build(zero_vector_df).search(empty_df, 3).collect() == []
    assert_same_rows(
        ImpactIndex.build(zero_vector_df).search(zero_vector_df, 3), [(1, 1, 1, 0)]
    )
