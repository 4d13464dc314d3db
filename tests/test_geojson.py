"""Tests for reading GeoJSON feature collections in parallel. All data is synthetic; one file is truncated on purpose."""

import json

import pytest

from cornerlot.sources.census import MEASURES
from cornerlot.sources.geojson import read_area_features
from tests.comparing import assert_same_rows

PROPERTIES = dict.fromkeys(MEASURES.values(), 1.5)
EDGE_CASE_STRINGS = ['}}],{"', "\\", '\\"}', "[{é🍜", "}" * 3000, "plain"]


@pytest.fixture
def small_splits(spark, tight_limits):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2500)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def bytes_read(spark):
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_collection_is_not_rescanned_per_value(spark, tmp_path):
    features = [
        {"geometry": {"type": "Point"}, "properties": {"GeoUID": str(n), **PROPERTIES}}
        for n in range(3000)
    ]
    file_size = (tmp_path / "areas.geojson").write_text(
        json.dumps({"features": features})
    )
    bytes_before = bytes_read(spark)
    areas_df = read_area_features(spark, [str(tmp_path)])
    assert bytes_read(spark) - bytes_before < 20 * file_size
    assert_same_rows(
        areas_df.select("geo_uid", "median_income"),
        [(str(n), 1.5) for n in range(3000)],
    )


def test_reads_collection_with_arbitrary_split_boundaries(
    spark, tmp_path, small_splits
):
    expected = [
        (str(n), EDGE_CASE_STRINGS[n % 6] if n < 12 else EDGE_CASE_STRINGS[n % 4])
        for n in range(40)
    ]
    features = [
        {"properties": {"GeoUID": geo_uid, "region_code": region, **PROPERTIES}}
        for geo_uid, region in expected
    ]
    collection = {
        "links": features[:3],
        "crs": {"features": features[0]},
        "features": features,
        "more": features[12:],
    }
    for indent in (None, 1):
        content = json.dumps(collection, indent=indent, ensure_ascii=False).replace(
            '"39"', "9330001.10"
        )
        (tmp_path / f"{indent}.geojson").write_text(
            content + "\n" * (indent or 0), encoding="utf-8"
        )
    expected[-1] = ("9330001.10", expected[-1][1])
    assert_same_rows(
        read_area_features(spark, [str(tmp_path)]).select("geo_uid", "region_code"),
        expected * 2,
    )


def test_truncated_collection_raises(spark, tmp_path):
    (tmp_path / "areas.geojson").write_text(
        json.dumps({"features": [{"properties": PROPERTIES}] * 3})[:-30]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_area_features(spark, [str(tmp_path)])
