"""The table loader: declared schemas, no inference, no coercion."""

import pytest
from pyspark.sql import functions as F

from faresettle import jobs, schemas
from faresettle.sources.tables import SchemaMismatch, read_table


def test_scan_feed_returns_every_row_unchanged(spark, odd_dir):
    feed = jobs.scan_feed(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/card_feed.parquet")
    assert feed.columns == schemas.FEED_COLUMNS
    assert feed.schema == schemas.FEED
    assert feed.count() == raw.count()
    assert feed.exceptAll(raw.select(*schemas.FEED_COLUMNS)).count() == 0


def test_a_column_of_another_type_fails_the_read(spark, tmp_path):
    # A made-up feed file whose amount column is stored as text.
    bad = spark.createDataFrame([], schemas.FEED).withColumn("amount_cents", F.lit("12").cast("string"))
    bad.write.parquet(str(tmp_path / "card_feed.parquet"))
    with pytest.raises(SchemaMismatch, match="amount_cents"):
        read_table(spark, str(tmp_path), "card_feed")


def test_a_missing_column_fails_the_read(spark, tmp_path):
    spark.createDataFrame([], schemas.FEED).drop("status").write.parquet(str(tmp_path / "card_feed.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column status"):
        read_table(spark, str(tmp_path), "card_feed")
