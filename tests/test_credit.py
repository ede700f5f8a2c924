"""Top exposures rank only the pairs that can be among them. All loans are made up for the test."""

from pyspark.sql import functions as F

from tessera.plans import credit


def test_top_exposures_rank_few_pairs_and_keep_ties(spark, monkeypatch):
    loans = spark.range(3000).selectExpr(
        "lpad(id, 5, '0') as loan_id", "'housing' as segment", "1.0D * (id div 2) as balance", "0.1D as pd", "0.5D as lgd",
        "700L as credit_score", "0L as days_late")
    scenarios = spark.range(3).selectExpr(
        "concat('s', id) as scenario_id", "10.0D + id as unemployment", "6.0D as inflation", "2.0D as gdp_growth",
        "8.0D as policy_rate", "10.0D as devaluation", "60.0D as oil_price")
    ranked = []
    rank = credit.top_k_per_group
    monkeypatch.setattr(credit, "top_k_per_group", lambda pairs, *rest: ranked.append(pairs.count()) or rank(pairs, *rest))
    got = credit.top_exposures(loans, scenarios, k=15)
    assert ranked[0] < 3 * 60
    # Two loans share each balance; the smaller id comes first.
    want = [f"{n:05}" for top in range(2998, 2982, -2) for n in (top, top + 1)][:15]
    for number in range(3):
        rows = got.filter(F.col("scenario_id") == f"s{number}").orderBy("rank").collect()
        assert [r.loan_id for r in rows] == want and [r.rank for r in rows] == list(range(1, 16))
        assert abs(rows[0].share - 1499 / (1499 * 1500)) < 1e-12
