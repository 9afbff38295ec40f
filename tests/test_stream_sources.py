"""Streaming jobs over tables that are folders of several files."""

import pytest

from kindred.sources.tables import read_table
from kindred.streaming import health, ratings_stream, trending

TABLES = (
    "ratings", "item_catalog", "api_requests", "routed_requests", "user_factors", "item_factors", "model_versions",
)


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The smallest tables, each written as a folder of two files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in TABLES:
        read_table(spark, f"{data_root}/sf0.001", name).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def _same(job, spark, data_root, folders):
    def rows(data_dir):
        return sorted(map(str, job(spark, data_dir).collect()))

    got = rows(folders)
    assert got and got == rows(f"{data_root}/sf0.001")


@pytest.mark.parametrize("job", [ratings_stream.stream_popular_items, ratings_stream.stream_ratings_upsert])
def test_rating_streams_read_every_file_of_a_folder(spark, data_root, folders, job):
    _same(job, spark, data_root, folders)


def test_trending_items_read_every_file_of_a_folder(spark, data_root, folders):
    _same(trending.stream_trending_items, spark, data_root, folders)


def test_request_health_reads_every_file_of_a_folder(spark, data_root, folders):
    _same(health.stream_request_health, spark, data_root, folders)
