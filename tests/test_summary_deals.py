"""Market summaries, distributed ranking and the deal reports."""

from pyspark.sql import functions as F

from estately.operators.ranking import global_row_number, top_k_per_group


def test_global_row_number_matches_sort(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 1000).alias("k"), F.col("id")).repartition(5)
    ranked = global_row_number(df, [F.col("k"), F.col("id")])
    got = [r.id for r in ranked.orderBy("rank").collect()]
    want = [r.id for r in df.orderBy("k", "id").collect()]
    assert got == want
    assert [r.rank for r in ranked.orderBy("rank").collect()] == list(range(1, 5001))


def test_top_k_per_group(spark):
    rows = [("g1", i, float(10 - i)) for i in range(10)] + [("g2", 0, 1.0)]
    df = spark.createDataFrame(rows, "g string, i int, v double")
    got = sorted((r.g, r.position, r.i) for r in top_k_per_group(df, ["g"], [F.col("v")], 3).collect())
    assert got == [("g1", 1, 9), ("g1", 2, 8), ("g1", 3, 7), ("g2", 1, 0)]


def test_deal_ratio_fixture(spark):
    facts = spark.createDataFrame([("x", 900.0), ("y", 1200.0), ("z", 800.0)], "slug string, fact double")
    preds = spark.createDataFrame([("x", 1000.0), ("y", 1000.0)], "slug string, pred double")
    j = facts.join(preds, "slug").withColumn("ratio", F.col("fact") / F.col("pred"))
    ranked = global_row_number(j, [F.col("ratio").asc_nulls_last(), F.col("slug")])
    assert [(r.slug, r.rank, r.ratio) for r in ranked.orderBy("rank").collect()] == [("x", 1, 0.9), ("y", 2, 1.2)]


def test_price_prediction_quality(spark, data_dir):
    """Held-out accuracy: median relative error at most 0.20 and within 1.1x of the
    micro-district-median baseline, computed independently here."""
    import statistics
    from estately.plans.deals import is_training_slug, latest_clean_rows, price_prediction
    preds = {r.slug: r.predicted_sqm_price for r in price_prediction(spark, data_dir).collect()}
    rows = latest_clean_rows(spark, data_dir).select(
        "slug", "micro_district", "sqm_price", is_training_slug(F.col("slug")).alias("train")).collect()
    train = [r for r in rows if r.train]
    scored = [r for r in rows if not r.train]
    assert preds and set(preds) == {r.slug for r in scored}
    assert all(v > 0 for v in preds.values())
    by_micro = {}
    for r in train:
        by_micro.setdefault(r.micro_district, []).append(r.sqm_price)
    overall = statistics.median(r.sqm_price for r in train)
    base = {m: statistics.median(v) for m, v in by_micro.items()}
    err = statistics.median(abs(preds[r.slug] - r.sqm_price) / r.sqm_price for r in scored)
    base_err = statistics.median(abs(base.get(r.micro_district, overall) - r.sqm_price) / r.sqm_price for r in scored)
    assert err <= 0.20
    assert err <= 1.1 * base_err


def test_group_quantile_is_exact(spark):
    """Exact lower quantiles with ties, NULL groups, NULL values and a group far larger than the sketch."""
    import math
    import random
    from estately.operators.ranking import group_quantile
    rnd = random.Random(11)
    rows = [(None, 1.0), (None, 4.0), (1, 2.0), (1, None)]
    rows += [(2, float(rnd.choice([1, 2, 2, 3, 5]))) for _ in range(200)]
    rows += [(3, rnd.random()) for _ in range(501)]
    rows += [(4, float(rnd.randrange(10**6))) for _ in range(60_000)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    got = {r.g: (r.m, r.n) for r in group_quantile(df, ["g"], "v", 0.5, "m", "n").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        want[g] = (vals[math.ceil(len(vals) / 2) - 1], len(vals))
    assert got == want
