"""Segmentation, silhouette, profiling and lifetime-value operators on rows built here."""

import random

import pytest
from pyspark.sql import functions as F

from saleslake.operators import clv, profiling, segmentation


def planted(spark, per=30, seed=7):
    rnd = random.Random(seed)
    centres = [(100.0, 2.0, 1.0, 10.0), (5000.0, 60.0, 3.0, 5.0), (800.0, 10.0, 2.0, 300.0), (2000.0, 25.0, 6.0, 60.0)]
    rows = []
    for c, centre in enumerate(centres):
        for i in range(per):
            v = [x * (1 + rnd.uniform(-0.03, 0.03)) for x in centre]
            rows.append((f"C{c}{i:03d}", v[0], int(round(v[1])), v[2], int(round(v[3])), "US-EAST", "paypal", c))
    return spark.createDataFrame(rows, "customer_id string, total_spent double, purchase_count long, "
                                 "avg_basket_size double, days_since_purchase int, primary_region string, "
                                 "preferred_payment string, truth int")


def test_kmeans_recovers_planted_clusters_and_orders_by_spend(spark):
    df = planted(spark)
    seg, _ = segmentation.segment_customers(df.drop("truth"))
    joined = seg.join(df.select("customer_id", "truth"), "customer_id").collect()
    pairs = {(r.truth, r.segment) for r in joined}
    assert len(pairs) == 4 and len({p[1] for p in pairs}) == 4
    means = {r.segment: r.m for r in seg.groupBy("segment").agg(F.avg("total_spent").alias("m")).collect()}
    assert means[0] == max(means.values()) and means[1] == min(means.values())
    assert means[2] < means[3]
    labels = {r.segment: r.segment_label for r in seg.select("segment", "segment_label").distinct().collect()}
    assert labels == {0: "High-Value Frequent", 1: "At-Risk", 2: "New/Low-Spend", 3: "Moderate"}


def brute_silhouette(points, labels):
    def d(p, q):
        return sum((a - b) ** 2 for a, b in zip(p, q))
    clusters = sorted(set(labels))
    s = []
    for i, (p, c) in enumerate(zip(points, labels)):
        own = [q for j, (q, l) in enumerate(zip(points, labels)) if l == c and j != i]
        if not own:
            s.append(0.0)
            continue
        a = sum(d(p, q) for q in own) / len(own)
        b = min(sum(d(p, q) for q, l in zip(points, labels) if l == k) / labels.count(k)
                for k in clusters if k != c)
        s.append((b - a) / max(a, b))
    return sum(s) / len(s)


def test_silhouette_equals_pairwise_definition(spark):
    rnd = random.Random(3)
    pts = [(rnd.gauss(0, 1), rnd.gauss(0, 1)) for _ in range(40)]
    labels = [i % 3 for i in range(39)] + [5]  # one singleton cluster
    df = spark.createDataFrame([(x, y, l) for (x, y), l in zip(pts, labels)], "x double, y double, segment int")
    row = segmentation.silhouette(df, cols=["x", "y"]).first()
    assert row.silhouette == pytest.approx(brute_silhouette(pts, labels), rel=1e-9)
    assert (row.customers, row.segments) == (40, 4)
    one = segmentation.silhouette(df.withColumn("segment", F.lit(1)), cols=["x", "y"]).first()
    assert one.silhouette is None


def test_scaled_features_have_zero_mean_unit_deviation(spark):
    df = planted(spark).withColumn("avg_basket_size", F.lit(2.0))
    z = segmentation.scale_features(df)
    st = z.agg(*[F.avg(c).alias(f"m_{c}") for c in segmentation.Z_COLUMNS],
               *[F.stddev_samp(c).alias(f"s_{c}") for c in segmentation.Z_COLUMNS]).first().asDict()
    for c in segmentation.Z_COLUMNS:
        assert st[f"m_{c}"] == pytest.approx(0.0, abs=1e-9)
    assert st["s_total_spent_z"] == pytest.approx(1.0)
    assert st["s_avg_basket_size_z"] == 0.0


def test_exact_quantiles_histogram_and_boxplot(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 10.0, 50.0, 7.0, 8.0, 9.0, 4.0]
    df = spark.createDataFrame([(f"c{i}", v, "A" if i % 2 else "B") for i, v in enumerate(vals)],
                               "customer_id string, v double, g string")
    hist = profiling.histogram(df, "v", bins=10).collect()
    assert sum(r.customers for r in hist) == len(vals) and len(hist) == 10 and hist[-1].customers == 1
    box = {r.g: r for r in profiling.boxplot_stats(df, "v", "g").collect()}
    a = sorted(v for i, v in enumerate(vals) if i % 2)

    def q(xs, p):
        pos = (len(xs) - 1) * p
        lo, hi = int(pos), min(int(pos) + 1, len(xs) - 1)
        return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)
    assert box["A"].median == pytest.approx(q(a, 0.5)) and box["A"].q1 == pytest.approx(q(a, 0.25))
    assert box["A"].customers == 5


def test_split_is_layout_independent_and_recommendations_follow_thresholds(spark):
    df = spark.createDataFrame([(f"CUST{i:010d}",) for i in range(500)], "customer_id string")
    a = {r.customer_id: r.split for r in clv.train_test_split(df).collect()}
    b = {r.customer_id: r.split for r in clv.train_test_split(df.repartition(7)).collect()}
    assert a == b and 0.1 < sum(v == "test" for v in a.values()) / 500 < 0.3
    preds = spark.createDataFrame([(500.0, "x"), (500.01, "x"), (300.0, "x"), (150.0, "At-Risk"), (151.0, "At-Risk"),
                                   (10.0, "Moderate")], "predicted_clv double, segment_label string")
    got = [r.recommendation for r in clv.recommend(preds).collect()]
    assert got == ["Premium Care", "VIP Treatment", "Growth Potential", "Retention Focus", "Growth Potential",
                   "Standard Care"]


def test_correlations_are_symmetric_and_null_for_constants(spark):
    df = spark.createDataFrame([(float(i), float(2 * i + 1), 3.0) for i in range(10)], "a double, b double, c double")
    got = {(r.feature_a, r.feature_b): r.correlation for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(1.0) and got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0
    assert len(got) == 9 and all(x is None or -1 <= x <= 1 for x in got.values())


@pytest.mark.parametrize("n,accuracy", [(1, 20000), (7, 20000), (5000, 50), (20000, 100)])
def test_bracketed_quantiles_equal_exact_percentile(spark, n, accuracy):
    from saleslake.functions import stats
    rnd = random.Random(n)
    # Heavy ties (a third of the rows share one value) plus spread values.
    vals = [rnd.choice([1.0, 2.0, 3.0, 3.0, 3.0, rnd.random() * 1000]) for _ in range(n)]
    df = spark.createDataFrame([(v, i % 3) for i, v in enumerate(vals)], "v double, g int")
    probs = [0.0, 0.25, 0.5, 0.95, 1.0]
    got = stats.exact_quantiles(df, ["v"], probs, accuracy=accuracy).first()
    want = df.agg(F.percentile("v", probs)).first()[0]
    assert [got[f"q{i}"] for i in range(len(probs))] == pytest.approx(want, rel=1e-12)
    by = {r.g: [r[f"q{i}"] for i in range(len(probs))]
          for r in stats.exact_quantiles(df, ["v"], probs, by=["g"], accuracy=accuracy).collect()}
    exact = {r.g: r[1] for r in df.groupBy("g").agg(F.percentile("v", probs)).collect()}
    assert by.keys() == exact.keys()
    for g in exact:
        assert by[g] == pytest.approx(exact[g], rel=1e-12)


def test_the_forest_is_fitted_on_few_partitions(spark, monkeypatch):
    """What a deep forest sends around grows with its nodes times the partitions, not with the customers."""
    partitions = []
    monkeypatch.setattr(clv.Pipeline, "fit", lambda pipeline, rows: partitions.append(rows.rdd.getNumPartitions()))
    clv.train_clv_model(spark.range(60_000).selectExpr("string(id) AS customer_id"))
    assert partitions == [12]


def test_similar_customers_stand_together_in_the_fit(spark, monkeypatch):
    """Neighbours take the same branches of the trees, whatever order the customers arrive in."""
    layout = []
    monkeypatch.setattr(clv.Pipeline, "fit", lambda pipeline, rows: layout.extend(rows.rdd.glom().collect()))
    rows = spark.range(5_000).selectExpr("string(id) AS customer_id", "int(id % 7) AS days_since_purchase", "double(id % 11) AS total_spent")
    clv.train_clv_model(rows, order=clv.SIMILAR_ORDER)
    places = [[(r.days_since_purchase, r.total_spent, r.customer_id) for r in part] for part in layout]
    assert len(places) == 2 and sum(map(len, places)) == 5_000 and all(part == sorted(part) for part in places)


@pytest.mark.parametrize("rows,partitions", [(0, 1), (5_000, 2), (60_000, 12), (2_399_999, 12), (7_700_000, 36)])
def test_large_fits_leave_no_task_to_run_alone(rows, partitions):
    assert segmentation.fit_partitions(rows, tasks=12) == partitions
