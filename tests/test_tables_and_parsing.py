"""Layer-table writes (overwrite, schema merge, publishing) and the parsing rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.functions.baskets import basket_problem, parse_basket
from emporium.functions.labels import compose_recodes
from emporium.plans import silver
from emporium.sources.exports import ORDER_COLUMNS, ORDER_SCHEMA, read_export
from emporium.sources.tables import (SchemaConflictError, read_table, save_layer,
                                     write_table)


def test_overwrite_replaces_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    write_table(df, path)
    write_table(df, path)
    assert read_table(spark, path).count() == 2


def test_schema_merge_keeps_missing_columns_and_appends_new(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1, "a", "x")], "id long, v string, note string"), path,
                merge=False)
    write_table(spark.createDataFrame([(2, "b", 3.5)], "id long, v string, extra double"), path)
    stored = read_table(spark, path)
    assert stored.columns == ["id", "v", "note", "extra"]
    assert [tuple(r) for r in stored.collect()] == [(2, "b", None, 3.5)]


def test_schema_merge_rejects_type_conflict_without_writing(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1, "a")], "id long, v string"), path)
    with pytest.raises(SchemaConflictError):
        write_table(spark.createDataFrame([("1", "b")], "id string, v string"), path)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(1, "a")]


def test_publish_by_name_follows_schema_changes(spark, tmp_path):
    path = str(tmp_path / "t")
    save_layer(spark.createDataFrame([(1,)], "id long"), path, name="emporium_test.layer")
    save_layer(spark.createDataFrame([(1, "x")], "id long, v string"), path,
               name="emporium_test.layer")
    assert spark.table("emporium_test.layer").columns == ["id", "v"]


def test_csv_export_keeps_text_and_na(spark, tmp_path):
    path = tmp_path / "orders.csv"
    header = ",".join(ORDER_COLUMNS)
    path.write_text(header + "\n" + "2022-01-01T00:00:00Z,7,b1,s1,NA,Card,Success,,,0,,1,2,5\n")
    row = read_export(spark, str(path), ORDER_SCHEMA, fmt="csv").first()
    assert row.customer_id == 7 and row.product_metadata == "NA" and row.promo_amount is None


# Basket texts and the rows they give; the texts are made up for the test.
BASKETS = [
    ("[{'product_id': 1, 'quantity': 2, 'item_price': 3}]", [(1, 2, 3)], None),
    ("{'product_id': 1, 'quantity': 2, 'item_price': 3}", [(1, 2, 3)], None),
    ("[{'product_id': 1, 'quantity': 2, 'item_price': 3, 'extra': 9}]", [(1, 2, 3)], None),
    ("[{'product_id': 1}]", [(1, None, None)], None),
    ("[{'product_id': 1, 'quantity': 2.5, 'item_price': 3}]", [(1, None, 3)], None),
    ("[{'product_id': '1', 'quantity': 2, 'item_price': 3}]", [(None, 2, 3)], None),
    ("[null]", [(None, None, None)], None),
    ("[]", [], "empty"),
    (None, [], "missing"),
    ("oops", [], "invalid"),
    ("null", [], "invalid"),
    ("[{'product_id': 1, 'quantity'", [], "invalid"),
    ("[{'product_id': 1, 'quantity': None}]", [], "invalid"),
]


@pytest.mark.parametrize("text,lines,reason", BASKETS)
def test_basket_rules(spark, text, lines, reason):
    df = spark.createDataFrame([(text,)], "m string").withColumn("p", parse_basket("m"))
    items = df.select(F.explode("p").alias("i")).select("i.*").collect()
    got = [tuple(r) if r is not None else (None, None, None) for r in items]
    assert got == lines
    assert df.select(basket_problem(F.col("m"), F.col("p"))).first()[0] == reason


def test_recodes_chain_through_passes():
    composed = compose_recodes(silver.SUB_CATEGORY_PASSES)
    assert composed["Perfumes"] == "Fragrances"
    assert composed["Fragrance"] == "Fragrances"
    assert composed["Skin"] == "Skin Care"
    assert "Skin Care" not in composed


def test_clean_products_matches_only_exact_labels(spark):
    rows = [(1, "men", "Apparel", "skin", "tshirts", "na", "Fall", "20x", "NA", "p"),
            (2, " Men", "Apparel", "Skin ", "Tshirts", "NA", None, "2019", None, None)]
    df = spark.createDataFrame(rows, "id long, gender string, masterCategory string, "
                               "subCategory string, articleType string, baseColour string, "
                               "season string, year string, usage string, "
                               "productDisplayName string")
    got = {r.product_id: r for r in silver.clean_products(df).collect()}
    assert (got[1].gender, got[1].sub_category, got[1].article_type, got[1].base_colour,
            got[1].year, got[1].usage) == ("Undefined", "skin", "tshirts", "na", None, None)
    assert (got[2].gender, got[2].sub_category, got[2].article_type, got[2].base_colour,
            got[2].year) == ("Undefined", "Skin ", "T-Shirts", None, 2019)


def test_command_line_runs_a_job(spark, odd_dir, tmp_path):
    from emporium.__main__ import job_names, main

    assert {"daily_sales", "full_refresh", "customer_rank"} <= set(job_names())
    out = str(tmp_path / "daily")
    main(["daily_sales", odd_dir, "--output", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["daily_sales", odd_dir, "--output", out])


def test_landing_rerun_keeps_earlier_columns_and_rows_once(spark, odd_dir, tmp_path):
    from emporium import jobs
    from emporium.plans import refresh
    from emporium.sources.exports import ShopExports

    previous = spark.conf.get("spark.emporium.output.root")
    spark.conf.set("spark.emporium.output.root", str(tmp_path / "tables"))
    try:
        export = ShopExports(spark, odd_dir).customers
        target = refresh.table_path(str(tmp_path / "tables" / "land_customers"),
                                    "bronze_customer")
        write_table(export.limit(5).withColumn("legacy_flag", F.lit("x")), target, merge=False)
        first = jobs.land_customers(spark, odd_dir)
        second = jobs.land_customers(spark, odd_dir)
        assert first.columns == export.columns + ["legacy_flag"] == second.columns
        assert second.count() == export.count()
        assert second.where(F.col("legacy_flag").isNotNull()).count() == 0
    finally:
        spark.conf.set("spark.emporium.output.root", previous)
