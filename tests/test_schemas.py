import datetime
import os
import re

import pytest

from kestrel.plans.demand_job import FEATURES, run_demand_job
from kestrel.plans.listings_job import listings_inferred_schema
from kestrel.sources import schemas as S
from kestrel.sources.models import load_scaler


def fits(text):
    """The types a text fits, by Python's own rules."""
    found = set()
    if re.fullmatch(r"[+-]?[0-9]+", text, re.A):
        found |= {name for name, bits in (("int", 31), ("bigint", 63)) if -(1 << bits) <= int(text) < 1 << bits}
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text, re.A):
        found.add("double")
    if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.A):
        try:
            datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            found.add("timestamp")
        except ValueError:
            pass
    return found | ({"boolean"} if text.lower() in ("true", "false") else set())


def by_hand(values):
    texts = [t for t in ((v or "").strip(" ") for v in values) if t]
    common = set(S.TYPES).intersection(*map(fits, texts)) if texts else set()
    return next((name for name in S.TYPES if name in common), "string"), len(values) - len(texts)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_listing_types_equal_plain_rules(spark, request, folder):
    folder = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{folder}/car_listings.parquet").toPandas()
    found = listings_inferred_schema(spark, folder).orderBy("position").collect()
    assert [r.column_name for r in found] == list(raw.columns)
    for r in found:
        values = [None if v is None else str(v) for v in raw[r.column_name]]
        assert (r.data_type, r.missing) == by_hand(values), r.column_name
        assert r.is_feature == (r.data_type in S.NUMERIC and r.column_name != "Price")


COLUMNS = {
    "whole": ["1", " +007 ", None, "-2147483648"], "large": ["2147483648", "1", "", "0"], "huge": ["9223372036854775808", "1", "2", "3"],
    "real": ["1", "2.5", "-1e-3", "4E5"], "near miss": ["1", ".5", "2", "3"], "time": ["2024-02-29 00:00:00", None, " ", "2023-01-01 23:59:59"],
    "no time": ["2023-02-29 00:00:00", None, None, None], "flag": ["TRUE", "false", " True", None], "blank": [None, "", "   ", None],
    "mixed": ["1", "true", None, None], "tab": ["1\t", "2", "3", "4"], "dotted.name": ["1", "2", "3", "x`"], "zeros": ["0" * 40 + "7", "1", "1", "1"],
}


def test_odd_texts_merging_and_saved_types(spark, tmp_folder):
    rows = list(zip(*COLUMNS.values()))
    raw = spark.createDataFrame(rows, S.text_schema(COLUMNS))
    want = {name: by_hand(values) for name, values in COLUMNS.items()}
    read = lambda found: {r.column_name: (r.type, r.missing) for r in found.withColumn("type", S.data_type()).collect()}
    assert read(S.infer_types(raw.repartition(3))) == want
    halves = [S.infer_types(spark.createDataFrame(part, raw.schema)) for part in (rows[:1], rows[1:], [])]
    assert read(S.merge_types(*halves)) == {**want, "blank": ("string", 4)}
    schema = S.as_schema(S.load_types(spark, S.save_types(S.merge_types(*halves), os.path.join(tmp_folder, "types"))))
    assert schema.names == list(COLUMNS)
    assert S.numeric_columns(schema, ["large"]) == ["whole", "huge", "real", "zeros"]


def test_a_new_numeric_column_becomes_a_feature(spark, tmp_folder):
    path = os.path.join(tmp_folder, "city.csv")
    hours = [f"2023-03-{1 + i // 24:02d} {i % 24:02d}:00:00" for i in range(48)]
    with open(path, "w") as f:
        f.write("rain,at,note,orders,degrees\n" + "".join(f"{i % 3 or ''},{at},n{i},{i},{i / 2}\n" for i, at in enumerate(hours)))
    job = dict(time_column="at", count_column="orders", zone_column=None)
    paths = run_demand_job(spark, path, os.path.join(tmp_folder, "out"), **job)
    scaler = load_scaler(spark, paths["scaler"])
    assert scaler.features == ["rain", "degrees", *FEATURES]
    assert scaler.means[0] == sum(i % 3 for i in range(44)) / 44
    with open(paths["train"]) as f:
        assert f.readline().strip().split(",") == [f"{name}_scaled" for name in scaler.features] + ["num_orders"]
    with open(path, "a") as f:
        f.write("wet,2023-03-03 00:00:00,n,1,1\n")
    again = run_demand_job(spark, path, os.path.join(tmp_folder, "again"), schema_folder=paths["schema"], **job)
    assert load_scaler(spark, again["scaler"]).features == scaler.features
    fresh = run_demand_job(spark, path, os.path.join(tmp_folder, "fresh"), **job)
    assert load_scaler(spark, fresh["scaler"]).features == ["degrees", *FEATURES]
