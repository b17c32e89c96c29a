"""Stops midway, damaged tables, extreme amounts and files whose columns are out of order."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from emporium.functions.casting import to_number
from emporium.operators.ranking import dense_rank_by
from emporium.operators.scan import running_by_key
from emporium.plans import bookings
from emporium.sources.exports import PRODUCT_SCHEMA, ShopExports, read_export
from emporium.sources.tables import existing_schema, write_table
from emporium.sources.versions import VersionedTables


def test_a_merge_that_stops_while_writing_loses_no_booking(spark, small_dir, tmp_path,
                                                           monkeypatch):
    orders = ShopExports(spark, small_dir).orders
    early = F.col("created_at") < "2020"
    target = str(tmp_path / "bookings")
    bookings.merge_bookings(orders.where(early), target)

    def stop_midway(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "commit", stop_midway)
        with pytest.raises(RuntimeError):
            bookings.merge_bookings(orders.where(~early), target)
    merged = bookings.merge_bookings(orders.where(~early), target)
    assert merged.count() == orders.select("booking_id").distinct().count()


def test_a_folder_without_a_finished_write_is_no_table_yet(spark, tmp_path):
    assert existing_schema(spark, str(tmp_path / "none")) is None
    (tmp_path / "emptied").mkdir()
    assert existing_schema(spark, str(tmp_path / "emptied")) is None
    spark.range(2).write.parquet(str(tmp_path / "plain"))
    assert existing_schema(spark, str(tmp_path / "plain")).fieldNames() == ["id"]


def test_extreme_amounts_stay_with_their_customer(spark):
    rows = [(1, 1, math.nan), (1, 2, 1.0), (2, 1, 1e17), (2, 2, 1.0)] + [
        (3, at, 7.0) for at in range(1, 9)]
    df = spark.createDataFrame(rows, "k long, at long, v double").repartition(3)
    got = {(r.k, r.at): (r.seq, r.running_sum, r.previous_mark) for r in running_by_key(
        df, "k", ["at"], "v", "at", partitions=6).collect()}
    assert math.isnan(got[1, 2][1]) and got[2, 1][1] == 1e17
    assert [got[3, at] for at in range(1, 9)] == [
        (at, 7.0 * at, None if at == 1 else at - 1.0) for at in range(1, 9)]


def test_ranking_runs_its_input_once(spark):
    runs = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            runs.add(batch.num_rows)
            yield batch

    df = spark.range(50, numPartitions=2).mapInArrow(count, "id long").repartition(3, "id")
    dense_rank_by(df, "id", "rank", partitions=None).count()
    # Once to choose the range boundaries and once for the rows, over one reused shuffle.
    assert runs.value == 50


def test_only_numbers_are_amounts(spark):
    texts = ["5", " 5.5 ", "-3", ".5", "1e3", "5d", "NaN", "Infinity", "5f", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(to_number("t")).collect()
    assert [r[0] for r in got] == [5.0, 5.5, -3.0, 0.5, 1000.0] + [None] * 6


def test_csv_columns_are_taken_by_name(spark, tmp_path):
    names = PRODUCT_SCHEMA.fieldNames()
    path = tmp_path / "products.csv"
    swapped = ["extra", *reversed(names)]
    path.write_text(",".join(swapped) + "\n" + ",".join(
        "7" if name == "id" else f"in {name}" for name in swapped) + "\n")
    row = read_export(spark, str(path), PRODUCT_SCHEMA, "csv").first()
    assert row.asDict() == {name: 7 if name == "id" else f"in {name}" for name in names}
    path.write_text("id,gender\n7,Men\n")
    with pytest.raises(ValueError, match="baseColour"):
        read_export(spark, str(path), PRODUCT_SCHEMA, "csv")


def test_writer_options_reach_the_files(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "t"), options={"compression": "gzip"})
    assert list((tmp_path / "t").rglob("*.gz.parquet"))
