"""Tests for file readers and writers. All file contents here are synthetic; some are intentionally corrupted."""

import csv
import io
import json
import re
import zipfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from cornerlot.operators.cleaning import InputError, resolve_coordinates
from cornerlot.queries import files
from cornerlot.sources import census, csv_text, gtfs, keyed_table
from cornerlot.sources.csv_files import EMPTY_NULL_VALUES, read_csv, write_csv
from cornerlot.sources.keyed_table import KeyedTable
from cornerlot.sources.tables import (
    CsvOptions,
    load,
    read_with_schema,
    read_table,
    table_path,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import FEEDS, NAN, frame, polygon, rectangle, create_zip_archive

EDGE_CASE_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    "\t",
    " ",
    "#",
    "NA",
    "é",
    "🍜",
    "\N{LINE SEPARATOR}",
    "a",
]


def generate_edge_case_texts(count):
    rng = np.random.default_rng(4)
    return [
        "".join(rng.choice(EDGE_CASE_FRAGMENTS, rng.integers(1, 7)))
        for _ in range(count)
    ] + ['x"y,' * 50_000]


def test_csv_export_round_trips_all_values(spark, tmp_path):
    numbers = np.random.default_rng(1).normal(0, 1, 2001) * 10.0 ** (
        np.arange(2001) % 40 - 20
    )
    rows = [
        (text, number, n, text[::-1])
        for n, (text, number) in enumerate(
            zip(generate_edge_case_texts(2000), numbers.tolist())
        )
    ]
    df = frame(spark, "first STRING, number DOUBLE, id BIGINT, last STRING", rows)
    assert [write_csv(df, str(tmp_path)) for _ in range(2)] == [len(rows)] * 2
    assert sorted(
        collect_rows(
            read_csv(spark, str(tmp_path), dict(df.dtypes), missing=EMPTY_NULL_VALUES)
        )
    ) == sorted(rows)


def test_csv_export_archives_previous_output_and_excludes_uncommitted_files(
    spark, tmp_path
):
    # Simulate task output left behind by a job that never committed.
    uncommitted_file = (
        tmp_path / "_temporary/0/task_1_0001_m_000000/part-00000-stopped.csv"
    )
    uncommitted_file.parent.mkdir(parents=True)
    uncommitted_file.write_text("id\n9\n")
    for i in range(3):
        write_csv(spark.range(i, i + 1).coalesce(1), str(tmp_path))
    assert collect_rows(read_table(spark, str(tmp_path))) == [(2,)]
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == ["id\n2\n"]
    archived_files = sorted(tmp_path.glob("_earlier/**/*.csv"))
    assert [file.read_text() for file in archived_files] == [
        "id\n9\n",
        "id\n0\n",
        "id\n1\n",
    ]


def test_csv_export_writes_standard_csv(spark, tmp_path):
    write_csv(
        frame(
            spark, "a STRING, b DOUBLE", [('say "hi"', NAN), ("", None), (" x\\", 1.5)]
        ).coalesce(1),
        str(tmp_path),
    )
    assert (
        next(tmp_path.glob("*.csv")).read_bytes()
        == b'a,b\n"say ""hi""",\n,\n x\\,1.5\n'
    )


def test_csv_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    ("location", "foreign"),
    [("out[1]", "out[1]/notes.txt"), ("out", "out"), ("out", "out/.git")],
)
def test_csv_export_preserves_unrelated_files_regardless_of_name(
    spark, tmp_path, location, foreign
):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / location))
    assert (tmp_path / foreign).read_text() == "keep me"


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    for name, note in (("plain.csv", '"a, ""b"""'), ("broken.csv", '"a\nb"')):
        (tmp_path / name).write_text(
            "n,note,filler\n"
            + "".join(f"{n},{note},{'x' * 1000}\n" for n in range(12_000))
        )
        df = read_table(spark, str(tmp_path / name), position="position")
        assert (df.rdd.getNumPartitions() > 1) == (name == "plain.csv")
        assert collect_rows(df.orderBy("position").select("n")) == list(
            zip(range(12_000))
        )


def test_read_table_restores_export_schema_and_applies_options_to_other_files(
    spark, tmp_path
):
    rows = [("NA", "12", 3, True), ("None", "7", None, None)]
    df = frame(spark, "name STRING, code STRING, rank INT, open BOOLEAN", rows)
    write_csv(df, f"{tmp_path}/export")
    assert read_table(spark, f"{tmp_path}/export").dtypes == df.dtypes
    assert_same_rows(read_table(spark, f"{tmp_path}/export"), df.collect())

    (tmp_path / "a.csv").write_text("name,zip,store_id\nNA,007,10\n-,02,2\n")
    assert_same_rows(
        read_table(spark, f"{tmp_path}/a.csv"), [(None, "007", 10), ("-", "02", 2)]
    )
    options = CsvOptions(missing=["-"], keep_codes=False)
    assert_same_rows(
        read_table(spark, f"{tmp_path}/a.csv", options), [("NA", 7, 10), (None, 2, 2)]
    )


def test_csv_schema_is_inferred_after_replacing_null_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\N{ZERO WIDTH NO-BREAK SPACE}name,count,share,blank\nNone,1,NA,\n7x,null, 2.5,\n"
    )
    df = read_csv(spark, str(tmp_path / "a.csv"))
    assert df.dtypes == [
        ("name", "string"),
        ("count", "bigint"),
        ("share", "double"),
        ("blank", "string"),
    ]
    assert_same_rows(df, [(None, 1, None, None), ("7x", None, 2.5, None)])


def test_csv_columns_resolve_by_name_and_unknown_columns_pass_through(spark, tmp_path):
    (tmp_path / "a.csv").write_text("longitude,zip,latitude\n2,007,1\njunk,,3\n")
    df = read_table(spark, str(tmp_path)).select("latitude", "longitude", "zip")
    assert_same_rows(df, [(1.0, 2.0, "007"), (3.0, None, None)])


def test_read_with_schema_raises_on_missing_column(spark, town):
    with pytest.raises(InputError, match="no column search_id"):
        read_with_schema(spark, table_path(town, "geocoder_responses"), "listing_pages")


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_text_parses_stdlib_csv_output(spark, quoting):
    records = [(text, "", text[::-1]) for text in generate_edge_case_texts(3000)]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("a", 'b,"\n', "c"), *records])
    raw_df = frame(spark, "id INT, content STRING", [(1, buffer.getvalue())])
    with_header_df = raw_df.selectExpr(
        "*", f"{csv_text.header_expr('content')} AS header"
    )
    index_exprs = {
        "a": csv_text.column_index_expr("a"),
        "b": csv_text.column_index_expr('b,"\n'),
        "c": csv_text.column_index_expr("z", "c"),
    }
    parsed_df = csv_text.parse_records(with_header_df, ["id"], index_exprs)
    assert sorted(collect_rows(parsed_df)) == [
        (1, record_no, *record) for record_no, record in enumerate(records)
    ]


def test_stream_chunks_yields_bounded_chunks_of_complete_records():
    records = [
        ["a", "b\n"],
        *[[text, text[::-1] * 20] for text in generate_edge_case_texts(9000)[:-1]],
    ]
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator="\r\n\n").writerows(records)
    headers, chunks = zip(
        *csv_text.stream_chunks(io.StringIO(buffer.getvalue(), newline=""))
    )
    parsed = [
        list(filter(None, csv.reader(io.StringIO(chunk, newline=""))))
        for chunk in chunks
    ]
    assert set(headers) == {'a,"b\n"'}
    assert parsed == [
        records[start : start + 1000] for start in range(0, len(records), 1000)
    ]


def test_large_archive_yields_all_records_or_none(spark, tmp_path):
    stops_csv = "stop_lat,stop_lon,stop_name\n" + "".join(
        f'{n},1,"stop\n{n:040}"\n' for n in range(30_000)
    )
    with zipfile.ZipFile(tmp_path / "_feed.zip", "w") as archive:
        archive.writestr("stops.txt", stops_csv)
    (tmp_path / ".damaged.zip").write_bytes(
        (tmp_path / "_feed.zip").read_bytes().replace(b"29999,1", b"29999,2")
    )
    records_df = gtfs.parse_stop_records(
        gtfs.read_feeds(
            spark, [f"file:{tmp_path}/_feed.zip", f"{tmp_path}/.damaged.zip"]
        )
    )
    expected = [(0, None, n, n) for n in range(30_000)] + [
        (1, "unreadable", None, None)
    ]
    assert_same_rows(
        records_df.select("feed_id", "problem", "record_no", "latitude"), expected
    )


def test_each_feed_type_gets_expected_validation_result(spark, town):
    assert_same_rows(
        files.check_transit_feeds(spark, town),
        [(n, *feed[-1]) for n, feed in enumerate(FEEDS)],
    )
    assert_same_rows(
        files.build_transit_stops(spark, town),
        [(49.251, -123.1), (49.35, -123.1), (1, 2), (0, 0)],
    )


def reference_stop_records(feed):
    """Parse a feed's stop coordinates using the standard library as a reference implementation."""
    content = next(
        (
            f["content"]
            for f in feed["folder_files"] or []
            if f["file_name"] == "stops.txt"
        ),
        None,
    )
    if not feed["is_folder"]:
        try:
            content = (
                zipfile.ZipFile(io.BytesIO(feed["file_bytes"] or b""))
                .read("stops.txt")
                .decode()
            )
        except (zipfile.BadZipFile, KeyError):
            return []
    if not content or not (
        feed["is_folder"] or feed["source_name"].lower().endswith(".zip")
    ):
        return []
    reader = csv.DictReader(
        io.StringIO(content.encode().decode("utf-8-sig"), newline=""), restval=""
    )
    coord_cols = [
        gtfs_name if gtfs_name in reader.fieldnames else fallback_name
        for gtfs_name, fallback_name in (
            ("stop_lat", "latitude"),
            ("stop_lon", "longitude"),
        )
    ]
    if not set(coord_cols) <= set(reader.fieldnames):
        return []
    return [
        tuple(
            float(r[c]) if re.fullmatch(r" *-?\d+(\.\d+)? *", r[c]) else None
            for c in coord_cols
        )
        for r in reader
    ]


def test_sample_feeds_match_stdlib_reference(spark, data_dir):
    feeds = [
        (feed, reference_stop_records(feed))
        for feed in pq.read_table(table_path(data_dir, "transit_feeds")).to_pylist()
    ]
    zip_records = [
        (f["feed_id"], n, *stop)
        for f, stops in feeds
        if not f["is_folder"]
        for n, stop in enumerate(stops)
    ]
    assert_same_rows(files.archive_stop_records(spark, data_dir), zip_records)
    assert_same_rows(
        files.build_transit_stops(spark, data_dir),
        {s for _, stops in feeds for s in stops if None not in s},
    )


def test_reads_feeds_from_file_system(spark, tmp_path):
    stops_csv = "stop_lat,stop_lon\n1,2\n"
    contents = {
        "folder.zip/stops.txt": stops_csv.encode(),
        "blank/stops.txt": b"",
        "other/agency.txt": b"x",
        "a [1] 100%.ZIP": create_zip_archive({"stops.txt": stops_csv}),
        "nested.zip": create_zip_archive({"gtfs/stops.txt": stops_csv}),
        "feed.tar": b"x",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    paths = [str(tmp_path / name.split("/")[0]) for name in [*contents, "absent.zip"]]
    validation_df = gtfs.validate_feeds(
        gtfs.parse_stop_records(gtfs.read_feeds(spark, paths))
    ).select("feed_id", "verdict")
    expected = [
        "ok",
        "no_coordinate_columns",
        "no_stops_file",
        "ok",
        "no_stops_file",
        "not_zip",
        "unreadable",
    ]
    assert_same_rows(validation_df, enumerate(expected))


def test_coordinate_columns_are_resolved_independently(spark):
    stops_df = frame(
        spark, "latitude DOUBLE, stop_lat DOUBLE, longitude DOUBLE", [(1, 2, 3)]
    )
    assert_same_rows(resolve_coordinates(stops_df), [(2, 3)])
    with pytest.raises(InputError, match="stop_lon or longitude"):
        resolve_coordinates(stops_df.drop("longitude"))


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (["v_CA21_107", "v_CA21_1: Population", "x.v_CA21_1"], "v_CA21_1: Population"),
        (["x.v_CA21_1", "v_CA21_1 (all)", "v_CA21_1"], "v_CA21_1"),
        (["v_CA21_10", "xv_CA21_1", " v_CA21_1", "x.v_CA21_1\n"], None),
    ],
)
def test_census_labels(labels, expected):
    assert census.find_label(labels, "v_CA21_1") == expected


def test_census_extract_from_json_with_custom_measures(spark, tmp_path):
    area = {
        "dataset": "CA16",
        "geo_level": "CT",
        "geojson": polygon(rectangle(0, 0, 1, 1)),
        "data.v_9": "12",
    }
    lines = [
        json.dumps({"area_id": n, "region_code": region, **area})
        for n, region in enumerate("ab")
    ]
    (tmp_path / "extract.json").write_text("\n".join(lines))
    extract_df = read_table(spark, str(tmp_path / "extract.json"))
    areas_df = census.with_geometry(
        census.census_areas(extract_df, "CA16", "CT", "b", {"dwellings": "v_9"})
    )
    assert collect_rows(areas_df.select("area_id", "dwellings", "geometry")) == [
        (1, 12.0, [[rectangle(0, 0, 1, 1)]])
    ]
    with pytest.raises(InputError, match="no column for v_CA21_1"):
        census.census_areas(extract_df)


def test_rejected_downloads_report_missing_and_available_columns(spark, town):
    rejected = {
        row.extract_id: row
        for row in census.find_rejected_downloads(
            load(spark, town, "census_files")
        ).collect()
    }
    assert sorted(rejected) == [0, 1, 2, 5]
    assert (len(rejected[0].lacking), rejected[0].labels) == (7, [])
    assert (rejected[2].lacking, rejected[2].labels[0]) == (["v_CA21_1"], "GeoUID")


def test_keyed_table_merges_layers_and_ignores_replayed_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    expected = {}
    for version in range(11):
        updates = {version % 4 or None: version, 100 + version: version}
        expected |= updates
        table.upsert(frame(spark, "id INT, value INT", updates.items()), version)
    table.upsert(frame(spark, "id INT, value INT", [(1, -1)]), version=10)
    assert_same_rows(table.read(), expected.items())
    assert len({path.rsplit("/", 2)[1] for path in table.read().inputFiles()}) == 3


def test_keyed_table_recovers_from_failed_write_and_truncated_commit(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(10, 20).selectExpr("if(id = 19, raise_error('lost'), id) AS id")
        )
    assert_same_rows(table.read(), zip(range(3)))

    table.upsert(spark.range(10, 20))
    commit_file = max((tmp_path / "commits").glob("*.json"))
    commit_file.with_name(f".{commit_file.name}.crc").unlink()
    commit_file.write_bytes(commit_file.read_bytes()[:40])
    assert_same_rows(table.read(), zip(range(3)))

    table.upsert(spark.range(2, 5))
    assert_same_rows(table.read(), zip(range(5)))


def test_keyed_table_reads_and_compacts_only_relevant_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_MOST_LAYERS", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"], part="id div 10")
    table.upsert(spark.range(30))
    unchanged_files = table.read(parts=[2]).inputFiles()
    table.upsert(spark.range(12), deleted=spark.range(12, 20))
    table.upsert(spark.range(1), deleted=spark.range(5, 12))
    assert_same_rows(table.read(), zip([*range(5), *range(20, 30)]))
    assert (
        table.read(parts=[1, 2]).inputFiles() == unchanged_files
        and len(table.read().inputFiles()) == 2
    )
    assert table.read(parts=[7]).collect() == []


def test_append_only_table_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "_MOST_LAYERS", 2)
    for _ in range(6):
        KeyedTable(spark, str(tmp_path)).upsert(spark.range(1))
    df = KeyedTable(spark, str(tmp_path)).read()
    assert (
        df.count() == 6
        and len({path.rsplit("/", 2)[1] for path in df.inputFiles()}) == 2
    )
