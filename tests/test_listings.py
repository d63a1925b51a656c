import math
import os
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import listings as L
from kestrel.plans import listings_job as J
from tests.oracle import assert_matches, normalized

WITH_SQL = ["listings_cast", "listings_describe", "listings_clean_scaled",
            "listings_clean_centered", "listings_scaler_params", "category_non_null_counts",
            "listings_stage_counts", "listings_quarantine", "price_histogram", "price_density",
            "brand_price_stats", "brand_year_price", "category_frequencies",
            "frequent_models_approx", "listings_latest_crawl", "listings_price_changes", "listings_encoded"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_listings_report_matches_sql(spark, sf001, name):
    assert_matches(getattr(J, name)(spark, sf001), sf001, getattr(J, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["listings_quarantine", "listings_clean_scaled",
                                  "listings_latest_crawl", "listings_price_changes", "listings_encoded"])
def test_listings_report_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches(getattr(J, name)(spark, odd), odd, getattr(J, name.upper() + "_SQL"))


def test_quarantine_and_clean_rows_partition_the_input(spark, sf001):
    raw = J.car_listings(spark, sf001).count()
    assert J.listings_quarantine(spark, sf001).count() + J.clean_table(spark, sf001).count() == raw


def test_rule_bounds(spark):
    rows = [(1, "100", "2000", "50"), (2, "100.01", "2000", "50"), (3, None, "2000", "50"),
            (4, "500", "1989", "50"), (5, "500", "1990", "50"), (6, "500", "2022", "50"),
            (7, "500", "2023", "50"), (8, "500", "2000", "10"), (9, "500", "2000", "11"),
            (10, "500", "2000", "499"), (11, "500", "2000", "500")]
    df = spark.createDataFrame(rows, "listing_id long, Price string, RegistrationYear string, Power string")
    df = df.withColumns({"Mileage": F.lit("5000"), "RegistrationMonth": F.lit("3")})
    df = df.withColumns({c: F.lit(None).cast("string") for c in L.CATEGORY_COLUMNS})
    kept = sorted(r.listing_id for r in L.clean_listings(df).collect())
    assert kept == [2, 5, 6, 9, 10]
    reasons = {r.listing_id: r.reason for r in L.quarantine_listings(df).collect()}
    assert reasons == {1: "price", 3: "price", 4: "year", 7: "year", 8: "power", 11: "power"}


def test_categories_keep_empty_text(spark):
    df = spark.createDataFrame([(None,), ("",), ("auto",)], "Gearbox string")
    got = [r.Gearbox for r in L.fill_categories(df, ["Gearbox"]).collect()]
    assert got == ["unknown", "", "auto"]


def test_export_reads_back_the_centred_table(spark, sf001):
    got = normalized(J.listings_export_single_csv(spark, sf001).collect())
    want = normalized(J.listings_clean_centered(spark, sf001).collect())
    assert got == want


def _write_listings_csv(spark, folder, target):
    raw = J.car_listings(spark, folder)
    raw.select([F.col(c).cast("string") for c in raw.columns]).coalesce(1).write \
        .option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(target)


def test_local_variant_publishes_one_named_file(spark, sf001, tmp_folder):
    src = os.path.join(tmp_folder, "raw")
    _write_listings_csv(spark, sf001, src)
    target = os.path.join(tmp_folder, "pub", "car_data_cleaned.csv")
    os.makedirs(os.path.dirname(target))
    with open(target, "w") as f:
        f.write("old file\n")
    result = J.run_listings_local(spark, src, target)
    assert os.path.isfile(target)
    assert sorted(os.listdir(os.path.dirname(target))) == ["car_data_cleaned.csv"]
    with open(target) as f:
        assert f.readline().strip() == ",".join(L.OUTPUT_COLUMNS)
    assert result["rows_after_filtering"] == J.clean_table(spark, sf001).count()
    assert [p["column_name"] for p in result["profile"]] == L.NUMERIC_COLUMNS


def test_category_levels_leave_out_the_own_fold(spark):
    rows = [("a", 0, 1.0), ("a", 0, 2.0), ("a", 1, 6.0), ("b", 1, 9.0), ("b", 2, 4.0), ("c", 3, 8.0)]
    train = spark.createDataFrame(rows, "Brand string, fold int, label double")
    asked = train.unionByName(spark.createDataFrame([("a", -1, None), ("new", -1, None)], train.schema))
    found = L.with_category_levels(asked, L.category_levels(train, "label", ["Brand"]), ["Brand"]).collect()

    def level(text, fold):
        others = [r for r in rows if r[1] != fold]
        own = [r[2] for r in others if r[0] == text]
        return (sum(own) + L.LEVEL_WEIGHT * sum(r[2] for r in others) / len(others)) / (len(own) + L.LEVEL_WEIGHT)

    wanted = sorted((fold, level(text, fold)) for text, fold, _ in [*rows, ("a", -1, None), ("new", -1, None)])
    assert np.allclose(sorted((r.fold, r.Brand_level) for r in found), wanted)


def test_saved_codes_encode_later_listings(spark, sf001, tmp_folder):
    src, out = os.path.join(tmp_folder, "raw"), os.path.join(tmp_folder, "out")
    _write_listings_csv(spark, sf001, src)
    J.run_listings_encoding(spark, src, out)
    encoded = spark.read.parquet(os.path.join(out, "encoded"))
    assert normalized(encoded.collect()) == normalized(J.listings_encoded(spark, sf001).collect())
    codes = spark.read.parquet(os.path.join(out, "codes"))
    brand = codes.where("category = 'Brand' and code = 3").first().text
    later = spark.createDataFrame([(brand, 1), ("never seen", 2)], "Brand string, other int")
    assert sorted(map(tuple, L.encode_categories(later, codes, ["Brand"]).collect()), key=str) == [(3, 1), (None, 2)]


def test_nothing_survives(spark, sf001, tmp_folder):
    folder = os.path.join(tmp_folder, "tables")
    raw = spark.read.parquet(os.path.join(sf001, "car_listings.parquet"))
    raw.withColumn("Price", F.lit("n/a")).write.parquet(os.path.join(folder, "car_listings.parquet"))
    assert J.listings_clean_scaled(spark, folder).count() == 0
    exported = J.listings_export_single_csv(spark, folder)
    assert exported.columns == L.OUTPUT_COLUMNS and exported.count() == 0


def test_spellings_of_a_category_are_merged(spark):
    texts = [" BMW\t", "bmw", "\u00a0Bmw ", "CITROE\u0308N", "citro\u00ebn", "citroen", "a  b", "", " \u2003", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, Brand string")
    once = L.harmonise_categories(df, ["Brand"])
    assert [r.Brand for r in once.orderBy("i").collect()] == [
        "bmw", "bmw", "bmw", "citro\u00ebn", "citro\u00ebn", "citroen", "a  b", "unknown", "unknown", "unknown"]
    assert sorted(L.harmonise_categories(once, ["Brand"]).collect()) == sorted(once.collect())


def test_harmonised_adverts(spark, odd):
    rows = {r.listing_id: r for r in J.listings_harmonised(spark, odd).collect()}
    checked = J.listings_price_check(spark, odd).collect()
    assert len(rows) == len(checked) > 0
    for r in checked:
        found = rows[r.listing_id]
        assert (found.Price, found.RegistrationYear) == (r.Price, r.RegistrationYear)
        assert found.Brand == unicodedata.normalize("NFC", r.Brand.lower()).strip() or found.Brand == "unknown"
