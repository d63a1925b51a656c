from kestrel.llm.tables import bounded_sample, likely_rows


def test_likely_rows_lose_no_match(spark):
    wanted = spark.range(0, 30000, 7).withColumnRenamed("id", "key")
    rows = spark.range(30000).selectExpr("id as key", "id % 3 as word")
    found = {r.key for r in likely_rows(rows, wanted, "key").collect()}
    assert found >= set(range(0, 30000, 7)) and len(found) < 4500
    assert likely_rows(rows, wanted.limit(0), "key").count() == 0


def test_bounded_sample(spark):
    rows = spark.range(20000).selectExpr("id", "if(id % 100 = 0, 'rare', 'common') as kind")
    found = bounded_sample(rows, "kind", "id", 500).groupBy("kind").count().collect()
    assert dict(map(tuple, found)) == {"rare": 200, "common": 500}
    assert bounded_sample(rows.limit(0), "kind", "id", 5).count() == 0
