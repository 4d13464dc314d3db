import re

import corpus_pipeline
from cornerlot.llm.tables import load
from cornerlot.sources.tables import write_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.llm.test_packing import assert_valid_packing


def run_stages(spark, docs, data_dir, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = write_parquet(
            stage(spark, docs, data_dir), f"{output_dir}/{name}"
        )
    return results


def test_each_stage_processes_full_output_of_previous_stage(spark, data_dir, tmp_path):
    docs = load(spark, data_dir, "documents")
    *stage_dfs, packed_df = run_stages(spark, docs, data_dir, tmp_path).values()
    assert all(
        df.dtypes == docs.dtypes and df.filter("n_chars != length(text)").isEmpty()
        for df in stage_dfs
    )
    filtered, trimmed, deduplicated, redacted = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    labels = load(spark, data_dir, "labels").collect()
    assert sum((row.doc_id in filtered) == row.quality for row in labels) > 0.97 * len(
        labels
    )
    assert trimmed.keys() < filtered.keys() and any(
        len(trimmed[doc_id]) < len(filtered[doc_id]) for doc_id in trimmed
    )
    assert deduplicated.items() < trimmed.items() and len(
        set(deduplicated.values())
    ) == len(deduplicated)
    assert redacted.keys() == deduplicated.keys() and "[EMAIL]" in "".join(
        redacted.values()
    )
    assert not re.search(r"\w@\w+\.\w", "\n".join(redacted.values()))
    assert_valid_packing(packed_df.collect(), redacted)
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        packed_df.collect()
    )


def test_stages_preserve_columns_for_edge_case_rows(spark, data_dir):
    source_df = load(spark, data_dir, "documents")
    rows = [
        (n % 5 or None, text, None, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ] + source_df.take(5)
    docs = with_clashing_columns(spark.createDataFrame(rows, source_df.schema))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes
        assert {value for row in result.collect() for value in row[5:]} == {"own"}


def test_empty_input_produces_empty_output_at_every_stage(spark, data_dir, tmp_path):
    empty_df = load(spark, data_dir, "documents").filter("false")
    assert all(
        df.isEmpty() for df in run_stages(spark, empty_df, data_dir, tmp_path).values()
    )
