"""Quality laws of the trained models and forecasts, checked on held-out rows."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tessera.operators.stats import roc_auc
from tessera.plans import anomaly, churn, shop
from tessera.sources.stored import StoredTable
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def big_dir():
    return os.path.join(data_root(), "sf0.1")


def test_churn_model_beats_chance_on_held_out_rows(spark, big_dir):
    scored = churn.churn_model_train_job(spark, big_dir)
    assert scored.count() >= 1000
    assert scored.agg(F.min("churn_prob"), F.max("churn_prob")).first()[0] >= 0
    auc = roc_auc(scored, "exited", "churn_prob").first().auc
    assert auc >= 0.62
    importances = churn.ml_feature_importance_job(spark, big_dir).orderBy("rank").collect()
    assert sum(r.importance for r in importances) == pytest.approx(1.0, abs=1e-6)
    assert "age" in [r.feature for r in importances[:3]]
    assert {r.feature for r in importances} == set(churn.MODEL_FEATURES)


def test_batch_score_rewrites_the_same_values(spark, sf_dir):
    first = churn.ml_batch_score_job(spark, sf_dir)
    second = churn.ml_batch_score_job(spark, sf_dir)
    assert first.count() == spark.read.parquet(os.path.join(sf_dir, "churn_scores.parquet")).count()
    assert first.exceptAll(second).count() == 0


def test_predictions_are_updated_in_place(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "predictions"), churn.PREDICTIONS)
    scored = lambda *rows: spark.createDataFrame(rows, churn.PREDICTIONS)
    churn.write_back(table, scored((1, 0.1, 0, "a"), (2, 0.2, 0, "a")))
    found = churn.write_back(table, scored((2, 0.9, 1, "b"), (3, None, None, "b")))
    assert sorted(map(tuple, found.collect())) == [(2, 0.9, 1, "b"), (3, None, None, "b")]
    assert sorted(map(tuple, table.read().collect())) == [(1, 0.1, 0, "a"), (2, 0.9, 1, "b"), (3, None, None, "b")]


def test_other_scores_get_another_model(spark, sf_dir, odd_dir):
    scores, others = (read_table(spark, d, "churn_scores") for d in (sf_dir, odd_dir))
    assert churn.model_version(scores) == churn.model_version(scores.repartition(3)) != churn.model_version(others)


def test_daily_forecast_beats_the_training_mean(spark, sf_dir):
    out = shop.daily_sales_forecast_job(spark, sf_dir)
    assert out.filter(F.col("forecast") < 0).count() == 0
    held = out.filter(F.col("actual").isNotNull())
    series = shop.category_daily(shop.valid_purchases(spark, sf_dir),
                                 spark.read.parquet(os.path.join(sf_dir, "products.parquet")))
    last = series.agg(F.max("day")).first()[0]
    means = (series.filter(F.col("day") <= F.date_sub(F.lit(last), 30)).groupBy("category")
             .agg(F.avg("revenue").alias("mean")))
    errors = (held.join(means, "category").groupBy("category")
              .agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
                   F.avg(F.abs(F.col("mean") - F.col("actual"))).alias("baseline")).collect())
    assert sum(1 for r in errors if r.model < r.baseline) >= len(errors) / 2
    assert out.filter(F.col("actual").isNull()).groupBy("category").count().agg(F.min("count")).first()[0] == 30


def test_anomaly_share_stays_low(spark, sf_dir):
    ranked = anomaly.warehouse_anomaly_ranking_job(spark, sf_dir).collect()
    assert ranked and all(r.share <= 0.10 for r in ranked)


def test_regression_metrics_match_numpy(spark, sf_dir):
    import numpy as np
    from tessera.plans import shop
    forecast = shop.daily_sales_forecast_job(spark, sf_dir).cache()
    out = {r.category: r for r in shop.regression_metrics(forecast, "actual", "forecast", ["category"]).collect()}
    rows = [r for r in forecast.collect() if r.actual is not None and r.forecast is not None]
    groups = {}
    for r in rows:
        groups.setdefault(r.category, []).append((float(r.actual), float(r.forecast)))
    groups[None] = [p for g in list(groups.values()) for p in g]
    assert set(out) == set(groups)
    for cat, pairs in groups.items():
        a = np.array([x for x, _ in pairs])
        f = np.array([y for _, y in pairs])
        nz = a != 0
        assert (out[cat].n, out[cat].level) == (len(pairs), int(cat is not None))
        assert out[cat].rmse == round(float(np.sqrt(np.mean((f - a) ** 2))), 4)
        assert out[cat].mae == round(float(np.mean(np.abs(f - a))), 4)
        want_mape = round(float(np.mean(np.abs((f[nz] - a[nz]) / a[nz]))), 4) if nz.any() else None
        assert (out[cat].mape is None and want_mape is None) or abs(out[cat].mape - want_mape) < 1e-4
