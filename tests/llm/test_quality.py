import numpy as np
import pyarrow as pa
import pytest

from cornerlot.llm import queries
from cornerlot.llm.quality import NeighbourClassifier
from cornerlot.llm.tables import load
from cornerlot.llm.terms import term_weights
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_prose,
    with_clashing_columns,
)


def generate_spam(seed):
    """Generate deliberately corrupted synthetic text."""
    return generate_prose(seed, 60).upper().replace(" ", " $$ ")


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, label INT")


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (n, generate_prose(n, 60) if n % 4 else generate_spam(n)) for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
    ]
    return NeighbourClassifier.fit(
        create_documents_df(spark, rows + rows[:50]),
        create_labels_df(spark, labels),
        max_examples=120,
    )


def test_held_out_accuracy(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir)
    held_out_df = scores.filter("held_out").join(
        load(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.98 and positive_rate_by_label[0] < 0.15
    assert (
        scores.filter("score BETWEEN 0 AND 1").count()
        == load(spark, data_dir, "documents").count()
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    load(spark, data_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    baseline, flipped = (
        queries.fit_quality_classifier(spark, input_dir)
        for input_dir in (data_dir, str(tmp_path))
    )
    assert np.array_equal(baseline.examples, flipped.examples) and np.array_equal(
        baseline.labels, flipped.labels
    )


def test_scores_match_brute_force_knn(classifier):
    assert 60 < len(classifier.examples) <= 120
    texts = pa.array(
        [
            f"{generate_prose(seed, seed % 50 + 1)} {generate_spam(seed)[: seed % 300]}"
            for seed in range(1000, 1600)
        ]
    )
    for vector, score in zip(
        classifier.embed(texts), classifier.scores(texts), strict=True
    ):
        similarities = classifier.examples.astype(np.int64) @ vector.astype(np.int64)
        is_neighbour = similarities >= max(np.sort(similarities)[-15], 1)
        assert score == pytest.approx(
            np.average(
                classifier.labels[is_neighbour],
                weights=similarities[is_neighbour] ** 8.0,
            )
        )


def test_term_weights_use_full_text_and_are_independent_of_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "end",
        "end",
        generate_prose(1, 3000),
        generate_prose(1, 3000) + " THE END!",
    ]
    batch_weights = term_weights(pa.array(texts))
    assert np.array_equal(
        batch_weights,
        np.concatenate([term_weights(pa.array([text])) for text in texts]),
    )
    assert not np.array_equal(batch_weights[-1], batch_weights[-2])


def test_scores_edge_case_rows_without_shuffle(spark, classifier):
    texts = [
        generate_prose(900, 200_000),
        generate_spam(901),
        *EDGE_CASE_TEXTS,
        generate_spam(901),
    ]
    scored_df = classifier.classify(
        with_clashing_columns(
            create_documents_df(spark, [(None, text) for text in texts])
        )
    ).drop("text")
    rows = scored_df.collect()
    assert [row.predicted for row in rows[:2]] == [1, 0] and rows[1].score == rows[
        -1
    ].score
    assert rows[2].score == rows[3].score == classifier.labels.mean()
    assert all(0 <= row.score <= 1 and row.key == "own" for row in rows)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_empty_tables(spark, classifier):
    assert classifier.classify(create_documents_df(spark, [])).collect() == []
    empty_classifier = NeighbourClassifier.fit(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert (
        empty_classifier.classify(create_documents_df(spark, [(1, "a")])).first().score
        == 0.5
    )
