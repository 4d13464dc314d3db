"""Test StoreFolder ingestion with many small synthetic store files."""

from cornerlot.streaming.replay import replay
from cornerlot.streaming.sites import StoreFolder
from tests.comparing import assert_same_rows


def test_small_files_are_ingested_in_one_batch_with_bounded_subdirectory_count(
    spark, tmp_path
):
    content_expr = r"concat('latitude,longitude\n1,', id / 1e4) AS content"
    files = spark.range(1100).selectExpr(
        "id AS file_id", content_expr, "timestamp_seconds(id) AS delivered_at"
    )
    job = StoreFolder(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    result = replay(job, {"store_files": files}, deliveries=1)
    assert_same_rows(
        result.select("file_id", "longitude"), [(n, n / 1e4) for n in range(1100)]
    )
    assert job.table.latest_version() == 0
    assert len(list((tmp_path / "inbox" / "store_files").iterdir())) <= 64
    assert spark.conf.getAll == original_conf
