from collections import Counter
from itertools import groupby, pairwise

import pytest

from cornerlot.llm import queries
from cornerlot.llm.line_dedup import (
    DEFAULT_CHUNKER,
    LineChunker,
    remove_repeated_chunks,
)
from cornerlot.llm.tables import load
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_prose,
    with_clashing_columns,
)

PASSAGE = [generate_prose(seed, 9) for seed in range(1000, 1040)]


def split_into_chunks(data, window_counts):
    """Yield the bytes, line numbers and byte offsets of every chunk, whether or not it is a duplicate."""
    for _, run in groupby(
        DEFAULT_CHUNKER.windows(data), key=lambda window: window_counts[window[-1]]
    ):
        lines, starts, ends, next_starts, hashes = zip(*run)
        minima = [
            i
            for i in range(1, len(hashes) - 1)
            if hashes[i] == min(hashes[i - 1 : i + 2])
        ]
        for first, stop in pairwise([0, *minima, len(hashes)]):
            start, last = starts[first], stop - 1
            yield data[start : ends[last]], range(lines[first], lines[last] + 2), range(
                start, next_starts[last]
            )


def brute_force(rows, keep_first=True):
    bytes_by_row = {
        row: (row[1] or "").encode()
        for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    }
    window_counts = Counter(
        window[-1]
        for row in rows
        for window in DEFAULT_CHUNKER.windows(bytes_by_row[row])
    )
    chunk_counts = Counter(
        chunk
        for text in bytes_by_row.values()
        for chunk, *_ in split_into_chunks(text, window_counts)
    )
    seen, results = set(), {}
    for row, text in bytes_by_row.items():
        num_removed_chunks, removed_lines, removed_offsets = 0, set(), set()
        for chunk, lines, offsets in split_into_chunks(text, window_counts):
            if chunk in seen if keep_first else chunk_counts[chunk] > 1:
                num_removed_chunks += 1
                removed_lines.update(lines)
                removed_offsets.update(offsets)
            seen.add(chunk)
        deduped = bytes(
            byte for offset, byte in enumerate(text) if offset not in removed_offsets
        )
        deduped = deduped if text.endswith(b"\n") else deduped.removesuffix(b"\n")
        results[row] = (
            row[0],
            row[1] and deduped.decode(),
            num_removed_chunks,
            len(removed_lines),
            len(text) - len(deduped),
        )
    return [results[row] for row in rows]


def wrap_shared_passage(seed):
    context_lines = [
        generate_prose(100 * seed + line, 8) for line in range(seed % 7 + 4)
    ]
    return "\n".join([*context_lines[:-2], *PASSAGE, *context_lines[-2:]])


@pytest.mark.parametrize("window", [2, 3])
def test_removes_duplicate_passages_at_any_offset_and_preserves_surrounding_lines(
    spark, window
):
    rows, expected = [], []
    for length in (1, 2, 3, 4, 5, 7, 40):
        passage = [f"{length} {line}" for line in PASSAGE[:length]]
        for offset in range(6):
            unique_lines = [f"own line {line} of text {len(rows)}" for line in range(5)]
            text = "\n".join([*unique_lines[:offset], *passage, *unique_lines[offset:]])
            expected.append(
                (len(rows), "\n".join(unique_lines), length)
                if offset and length >= window
                else (len(rows), text, 0)
            )
            rows.append((len(rows), text))
        expected.append((len(rows), "", length + 5))
        rows.append((len(rows), rows[-6][1]))
    result_df = remove_repeated_chunks(
        create_documents_df(spark, rows), LineChunker(window)
    )
    assert_same_rows(result_df.select("doc_id", "text", "removed_lines"), expected)


def test_preserves_distinct_lines_and_removes_most_duplicate_line_pairs(
    spark, data_dir
):
    def collect_lines(df):
        return [
            [line for line in (row.text or "").split("\n") if line.strip()]
            for row in df.collect()
        ]

    def count_duplicate_pairs(lines_per_doc):
        pairs = [pair for lines in lines_per_doc for pair in pairwise(lines)]
        return len(pairs) - len(set(pairs))

    before = collect_lines(load(spark, data_dir, "documents"))
    after = collect_lines(queries.deduplicated_lines(spark, data_dir))
    assert set().union(*after) == set().union(*before)
    assert count_duplicate_pairs(after) < count_duplicate_pairs(before) / 20


def test_matches_brute_force_and_reuses_shuffle(spark, data_dir):
    rows = collect_rows(load(spark, data_dir, "documents").select("doc_id", "text"))
    result_df = queries.deduplicated_lines(spark, data_dir)
    assert_same_rows(result_df.collect(), brute_force(rows))
    assert "ReusedExchange" in get_physical_plan(result_df)


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_edge_cases_and_heavily_duplicated_passage(spark, keep_first):
    long_text = "\n".join(f"line {n % 9000}" for n in range(30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "same\n" * 9,
        "\n\nx\n\n\ny\n\n",
        "\nx\n\n\ny",
        long_text,
        *map(wrap_shared_passage, range(60)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no\nid"),
        (900, "no\nid"),
        (901, "listed\ntwice"),
        (901, "listed\ntwice"),
        (901, "p\nq"),
    ]
    result_df = remove_repeated_chunks(
        with_clashing_columns(create_documents_df(spark, rows)), keep_first=keep_first
    )
    columns = "doc_id", "text", "removed_chunks", "removed_lines", "removed_bytes"
    assert_same_rows(
        result_df.filter("cuts = 'own' AND key = 'own'").select(*columns),
        brute_force(rows, keep_first),
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    class ConstantHashChunker(LineChunker):
        def line_hash(self, line):
            return 7

    result_df = remove_repeated_chunks(
        create_documents_df(spark, [(1, "a\nb"), (2, "a\nB"), (3, "a\nB")]),
        ConstantHashChunker(),
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), [(1, "a\nb"), (2, "a\nB"), (3, "")]
    )


def test_empty_table(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).collect() == []
