"""Jobs that train, save, load and answer; fallbacks of the hybrid scorer; stored tables."""

import pytest
from kindred.operators.collaborative import FactorModel
from kindred.plans import content, curation


@pytest.mark.parametrize("job", [content.item_neighbours])
def test_a_rerun_replaces_the_stored_lists(spark, data_root, tmp_path, job):
    stored = f"{tmp_path}/lists"
    spark.range(3).write.parquet(stored)
    rows = job(spark, f"{data_root}/sf0.001", stored).count()
    assert spark.read.parquet(stored).count() == rows > 0
    assert "id" not in spark.read.parquet(stored).columns


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_storing_tables_changes_nothing(spark, data_root, folder):
    rows = curation.table_roundtrip(spark, f"{data_root}/{folder}").collect()
    assert all(r.rows_lost == r.rows_added == 0 and r.rows_written == r.rows_read > 0 for r in rows)
    ratings = curation.ingest_ratings(spark, f"{data_root}/{folder}")
    assert sum(r.rows_read for r in rows if r.table_name == "ratings") == ratings.count()
    assert [r.part for r in rows if r.table_name == "item_catalog"] == ["all"]


def test_compared_tables_report_changed_rows(spark):
    columns = "day string, a string, b int"
    written = spark.createDataFrame([("1", "x", 1), ("1", "x", 1), ("1", None, 2), ("2", "", 3)], columns)
    read = spark.createDataFrame([("1", "x", 1), ("1", "x", 1), ("1", "", 2), ("2", "", 3)], columns)
    got = {r.part: tuple(r)[1:] for r in curation.compare_tables(written, read, "day").collect()}
    assert got == {"1": (3, 3, 6, 1, 1), "2": (1, 1, 2, 0, 0)}
