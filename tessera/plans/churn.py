"""Churn model: training, batch scoring, stored-prediction metrics and monitoring.

Metrics over stored predictions are grouped aggregations (per model version, month or
threshold cell); the ROC AUC and threshold curve use the prefix-sum forms of
``tessera.operators.stats`` so no window or sort spans a whole model version. The
model is a Spark ML pipeline (impute, index, one-hot, assemble, boosted trees) fitted
on training rows only and saved under the shared folder by version.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.corrections import update_from
from tessera.operators.stats import lower_median, roc_auc, threshold_counts
from tessera.operators.timestamps import day_before, shift_to
from tessera.session import path_exists, run_dir, shared_dir
from tessera.sources.stored import StoredTable
from tessera.sources.tables import read_table

NUMERIC_FEATURES = ["credit_score", "age", "tenure", "balance", "num_products", "has_card", "is_active",
                    "est_salary", "debt_to_income"]
CATEGORICAL_FEATURES = ["geography", "gender"]
# Input features in the order the importance report lists them before ranking.
MODEL_FEATURES = ["credit_score", "geography", "gender", "age", "tenure", "balance", "num_products",
                  "has_card", "is_active", "est_salary", "debt_to_income"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """Each customer's newest score (largest scored_at, then largest score_id).

    ``max`` of a struct ordered by (scored_at, score_id) is a partial aggregate, so a
    customer scored many times is reduced map-side.
    """
    newest = F.max(F.struct("scored_at", "score_id", "model_version", "churn_prob")).alias("_m")
    return (scores.groupBy("customer_id").agg(newest)
            .select("customer_id", "_m.score_id", "_m.scored_at", "_m.model_version", "_m.churn_prob"))


def _confusion(df: DataFrame, groups: list[str]) -> DataFrame:
    known = df.filter(F.col("exited").isNotNull())
    p, y = F.col("predicted_churn") == 1, F.col("exited") == 1
    return known.groupBy(*groups).agg(
        F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & ~y).alias("tn"), F.count_if(~p & y).alias("fn"))


def classification_metrics(scores: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 per model version."""
    c = _confusion(scores, ["model_version"])
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return c.select("model_version", "tp", "fp", "tn", "fn",
                    F.try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    F.try_divide(2 * precision * recall, precision + recall).alias("f1"))


def model_roc_auc(scores: DataFrame) -> DataFrame:
    """ROC AUC of stored churn probabilities per model version."""
    return roc_auc(scores.filter(F.col("exited").isNotNull()), "exited", "churn_prob", ["model_version"])


def threshold_curve(scores: DataFrame, model_version: str = "v1") -> DataFrame:
    """tp, fp, tpr and fpr at thresholds 0.00 .. 1.00 for one model version."""
    rows = scores.filter((F.col("model_version") == model_version) & F.col("exited").isNotNull())
    return threshold_counts(rows, "exited", "churn_prob", 100)


def default_cut(scores: DataFrame) -> dt.date:
    """First day of the month twelve months before the month of the latest score."""
    return scores.agg(F.add_months(F.trunc(F.max("scored_at"), "month"), -12)).first()[0]


def time_split(scores: DataFrame, cut: dt.date | None = None) -> DataFrame:
    """'train' for rows scored before ``cut``, else 'holdout'."""
    cut = cut or default_cut(scores)
    return scores.select("score_id", "scored_at",
                         F.when(F.col("scored_at") < F.lit(cut).cast("timestamp_ntz"), F.lit("train"))
                         .otherwise(F.lit("holdout")).alias("split"))


def prepare_features(scores: DataFrame, cut: dt.date | None = None) -> DataFrame:
    """Median-filled, standard-scaled numbers and geography indicators, fitted on train rows.

    Medians are exact lower medians (``lower_median``); means and population standard
    deviations come from one aggregate over the filled training rows; indicator levels
    are the training levels except the alphabetically first. Only these few
    statistics reach the driver.
    """
    cut = cut or default_cut(scores)
    is_train = F.col("scored_at") < F.lit(cut).cast("timestamp_ntz")
    train = scores.filter(is_train)
    med = {c: lower_median(train, c) for c in ("credit_score", "balance")}
    filled = scores.select(
        "score_id", "scored_at", "geography", F.col("age").cast("double").alias("age"),
        F.coalesce(F.col("balance"), F.lit(med["balance"])).cast("double").alias("balance"),
        F.coalesce(F.col("credit_score").cast("double"), F.lit(med["credit_score"])).alias("credit_score"),
        F.col("est_salary").cast("double").alias("est_salary"))
    scaled = ["age", "balance", "credit_score", "est_salary"]
    stats = (filled.filter(is_train)
             .agg(*[F.avg(c).alias(f"m_{c}") for c in scaled], *[F.stddev_pop(c).alias(f"s_{c}") for c in scaled])
             .first())
    levels = sorted(r[0] for r in train.select("geography").distinct().collect() if r[0] is not None)[1:]
    cols = [F.col("score_id")]
    for c in scaled:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
        cols.append(z.alias(f"z_{c}"))
    for lv in levels:
        cols.append(F.coalesce((F.col("geography") == lv).cast("int"), F.lit(0)).alias(f"geo_{lv}"))
    return filled.select(*cols)


def monitor_stats(scores: DataFrame, grain: str = "month") -> DataFrame:
    """Rows, rows with a missing feature, mean probability and known outcomes per period."""
    period = F.to_date(F.date_trunc(grain, "scored_at"))
    return (scores.groupBy(period.alias("period"), "model_version")
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.count_if(F.col("credit_score").isNull() | F.col("balance").isNull()).alias("null_features"),
                 F.avg("churn_prob").alias("mean_prob"),
                 F.count_if(F.col("exited").isNotNull()).alias("known_outcomes")))


DRIFT_FEATURES = ["age", "balance", "credit_score", "est_salary", "churn_prob"]


def monitor_drift(scores: DataFrame, baseline_start=dt.date(2024, 1, 1),
                  baseline_end=dt.date(2024, 3, 31)) -> DataFrame:
    """Monthly feature means per version minus the baseline mean over all versions."""
    day = F.to_date("scored_at")
    base = (scores.filter((day >= F.lit(baseline_start)) & (day <= F.lit(baseline_end)))
            .agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in DRIFT_FEATURES]))
    base_long = base.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("baseline_mean"))
                                                for f in DRIFT_FEATURES])).alias("b")).select("b.*")
    monthly = (scores.groupBy(F.trunc(day, "month").alias("month"), "model_version")
               .agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in DRIFT_FEATURES]))
    long = monthly.select("month", "model_version", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("period_mean")) for f in DRIFT_FEATURES])).alias("p"))
    return (long.select("month", "model_version", "p.*")
            .join(F.broadcast(base_long), "feature")
            .select("month", "model_version", "feature", "period_mean", "baseline_mean",
                    (F.col("period_mean") - F.col("baseline_mean")).alias("drift")))


def monitor_performance(scores: DataFrame) -> DataFrame:
    """Monthly row count, precision, recall and accuracy per model version (known outcomes)."""
    c = _confusion(scores.withColumn("month", F.trunc(F.to_date("scored_at"), "month")), ["month", "model_version"])
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    return c.select("month", "model_version", (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("n"),
                    F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, tp + fn).alias("recall"),
                    F.try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"))


def hash_split(df: DataFrame, key: str, train_share: float = 0.8, seed: int = 11) -> DataFrame:
    """Add ``split``: 'train' for about ``train_share`` of keys by a seeded hash, else 'test'."""
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(10_000)) / 10_000.0
    return df.withColumn("split", F.when(u < train_share, F.lit("train")).otherwise(F.lit("test")))


def _model_input(scores: DataFrame) -> DataFrame:
    return scores.select("score_id", "exited", *CATEGORICAL_FEATURES,
                         *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])


def churn_pipeline(max_iter: int = 60, max_depth: int = 4, seed: int = 5) -> Pipeline:
    """Impute (training median), index and one-hot categories, assemble, boosted trees."""
    imputer = Imputer(strategy="median", inputCols=NUMERIC_FEATURES,
                      outputCols=[f"{c}_f" for c in NUMERIC_FEATURES])
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC_FEATURES]
                                + [f"{c}_oh" for c in CATEGORICAL_FEATURES], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[imputer, *indexers, encoder, assembler, gbt])


def train_churn_model(scores: DataFrame, model_dir: str, version: str = "v1") -> tuple[PipelineModel, DataFrame]:
    """Fit on the hash-split training part of rows with known outcome; save under ``model_dir/version``."""
    labelled = hash_split(_model_input(scores.filter(F.col("exited").isNotNull())), "score_id")
    train = labelled.filter(F.col("split") == "train").withColumn("label", F.col("exited").cast("double"))
    model = churn_pipeline().fit(train)
    model.write().overwrite().save(os.path.join(model_dir, version))
    return model, labelled.filter(F.col("split") == "test")


def apply_churn_model(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(_model_input(rows) if "features" not in rows.columns else rows)
    prob = vector_to_array("probability")[1]
    return out.select("score_id", prob.alias("churn_prob"), (prob >= 0.5).cast("int").alias("predicted"), "exited")


def feature_importance(model: PipelineModel, sample: DataFrame) -> DataFrame:
    """Importance per input feature (one-hot slots summed back), ranked, summing to 1."""
    attrs = model.transform(_model_input(sample).limit(1)).schema["features"].metadata["ml_attr"]["attrs"]
    names = {a["idx"]: a["name"] for group in attrs.values() for a in group}
    weights = model.stages[-1].featureImportances.toArray()
    per_feature = dict.fromkeys(MODEL_FEATURES, 0.0)
    for idx, w in enumerate(weights):
        name = names.get(idx, "")
        for f in MODEL_FEATURES:
            if name == f"{f}_f" or name.startswith(f"{f}_oh"):
                per_feature[f] += float(w)
    total = sum(per_feature.values()) or 1.0
    rows = sorted(((f, v / total) for f, v in per_feature.items()), key=lambda kv: (-kv[1], kv[0]))
    return sample.sparkSession.createDataFrame(
        [(f, v, i + 1) for i, (f, v) in enumerate(rows)], "feature string, importance double, rank int")


def batch_score(model: PipelineModel, scores: DataFrame, version: str) -> DataFrame:
    """New probability, prediction and model version for every row, keyed by score_id."""
    scored = apply_churn_model(model, scores)
    return scored.select("score_id", F.col("churn_prob").alias("new_prob"), F.col("predicted").alias("new_pred"),
                         F.lit(version).alias("model_version"))


def write_back(table: StoredTable, scored: DataFrame) -> DataFrame:
    """Update the stored predictions by score_id and add the new ones; return those of ``scored``.

    Rows of other ids stay as they are. Running again with the same model stores the same values.
    """
    columns = [c for c in scored.columns if c != "score_id"]
    stored = table.read()
    added = scored.join(stored.select("score_id"), "score_id", "left_anti")
    table.replace(update_from(stored, scored, ["score_id"], columns).unionByName(added))
    return table.read().join(scored.select("score_id"), "score_id", "left_semi")


def _scores(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "churn_scores")


def _models(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "models", "churn")


CHURN_MODEL_VERSION = "v1"
PREDICTIONS = "score_id bigint, new_prob double, new_pred int, model_version string"


def model_version(scores: DataFrame) -> str:
    """The model's version for these labelled rows: other rows get another model."""
    labelled = _model_input(scores.filter("exited is not null"))
    rows, digest = labelled.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64(*labelled.columns)), F.lit(0))).first()
    return f"{CHURN_MODEL_VERSION}-{rows}-{digest & (2 ** 64 - 1):016x}"


def predictions_table(spark: SparkSession, tables_dir: str) -> StoredTable:
    """The lasting table of predictions for the scores under ``tables_dir``."""
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return StoredTable(spark, f"{shared_dir(spark)}/tables/churn-predictions-{name}", PREDICTIONS)


def latest_score_per_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent churn score of each customer."""
    return latest_scores(_scores(spark, tables_dir))


def ml_classification_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and rates of stored predictions per model version."""
    return classification_metrics(_scores(spark, tables_dir))


def ml_roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of stored probabilities per model version."""
    return model_roc_auc(_scores(spark, tables_dir))


def ml_threshold_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold curve of model version v1."""
    return threshold_curve(_scores(spark, tables_dir), "v1")


def ml_time_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train / holdout split with the last twelve months held out."""
    return time_split(_scores(spark, tables_dir))


def ml_prepare_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed, scaled and one-hot churn features fitted on the training months."""
    return prepare_features(_scores(spark, tables_dir))


def monitor_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly prediction counts per model version."""
    return monitor_stats(_scores(spark, tables_dir), "month")


def monitor_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly feature-mean drift against the first quarter of 2024."""
    return monitor_drift(_scores(spark, tables_dir))


def monitor_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly precision, recall and accuracy per model version."""
    return monitor_performance(_scores(spark, tables_dir))


def churn_model_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the churn model; scores of the held-out rows."""
    scores = _scores(spark, tables_dir)
    model, test = train_churn_model(scores, _models(spark), model_version(scores))
    out = apply_churn_model(model, test)
    path = run_dir(spark, "churn_test_scores")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def saved_or_trained(scores: DataFrame, model_dir: str) -> tuple[PipelineModel, str]:
    """The saved model of these scores, trained first if there is none, and its version."""
    spark, version = scores.sparkSession, model_version(scores)
    path = os.path.join(model_dir, version)
    if not path_exists(spark, path):
        train_churn_model(scores, model_dir, version)
    return PipelineModel.load(path), version


def ml_batch_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row with the saved model version and write predictions back by score_id."""
    scores = _scores(spark, tables_dir)
    model, version = saved_or_trained(scores, _models(spark))
    path = run_dir(spark, "churn-scored")
    batch_score(model, scores, version).write.parquet(path)
    return write_back(predictions_table(spark, tables_dir), spark.read.parquet(path))


def ml_feature_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked importances of the saved churn model."""
    scores = _scores(spark, tables_dir)
    return feature_importance(saved_or_trained(scores, _models(spark))[0], scores)


def rebased_scores_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2026, 6, 30)) -> DataFrame:
    """When each score would have been made, had scoring ended just before ``as_of`` or run on the day before."""
    moved = shift_to(_scores(spark, tables_dir), "scored_at", as_of, "shifted_at")
    return moved.select("score_id", "shifted_at", day_before("scored_at", as_of).alias("yesterday_at"))


REBASED_SCORES_SQL = """
WITH d AS (SELECT date_sub('day', max(scored_at), TIMESTAMP '2026-06-30 00:00:00') - 1 AS days FROM churn_scores)
SELECT score_id, scored_at + to_days(days::INT) AS shifted_at, DATE '2026-06-29' + scored_at::TIME AS yesterday_at FROM churn_scores, d"""

LATEST_SCORE_PER_CUSTOMER_SQL = """
SELECT customer_id, score_id, scored_at, model_version, churn_prob FROM churn_scores
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1"""

ML_CLASSIFICATION_METRICS_SQL = """
WITH c AS (
  SELECT model_version,
         count_if(predicted_churn = 1 AND exited = 1) AS tp, count_if(predicted_churn = 1 AND exited <> 1) AS fp,
         count_if(predicted_churn <> 1 AND exited <> 1) AS tn, count_if(predicted_churn <> 1 AND exited = 1) AS fn
  FROM churn_scores WHERE exited IS NOT NULL GROUP BY model_version),
r AS (
  SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
         tp / nullif(tp + fn, 0) AS recall FROM c)
SELECT model_version, tp, fp, tn, fn, accuracy, precision, recall,
       2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM r"""

ML_ROC_AUC_SQL = """
WITH k AS (SELECT * FROM churn_scores WHERE exited IS NOT NULL),
pairs AS (
  SELECT p.model_version,
         sum(CASE WHEN p.churn_prob > n.churn_prob THEN 1.0 WHEN p.churn_prob = n.churn_prob THEN 0.5 ELSE 0 END) AS s
  FROM k p JOIN k n ON p.model_version = n.model_version AND p.exited = 1 AND n.exited <> 1
  GROUP BY p.model_version),
cls AS (SELECT model_version, count_if(exited = 1) AS positives, count_if(exited <> 1) AS negatives
        FROM k GROUP BY model_version)
SELECT c.model_version, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN p.s / (c.positives * c.negatives) END AS auc
FROM cls c LEFT JOIN pairs p USING (model_version)"""

ML_THRESHOLD_CURVE_SQL = """
WITH k AS (SELECT * FROM churn_scores WHERE exited IS NOT NULL AND model_version = 'v1'),
t AS (SELECT i / 100.0 AS threshold FROM range(0, 101) r(i))
SELECT t.threshold, count_if(k.exited = 1 AND k.churn_prob >= t.threshold) AS tp,
       count_if(k.exited <> 1 AND k.churn_prob >= t.threshold) AS fp,
       count_if(k.exited = 1 AND k.churn_prob >= t.threshold) / nullif((SELECT count_if(exited = 1) FROM k), 0) AS tpr,
       count_if(k.exited <> 1 AND k.churn_prob >= t.threshold) / nullif((SELECT count_if(exited <> 1) FROM k), 0) AS fpr
FROM t, k GROUP BY t.threshold"""

ML_TIME_SPLIT_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', max(scored_at)) - INTERVAL 12 MONTH AS TIMESTAMP) AS cut FROM churn_scores)
SELECT score_id, scored_at, CASE WHEN scored_at < cut THEN 'train' ELSE 'holdout' END AS split
FROM churn_scores, c"""

MONITOR_STATS_SQL = """
SELECT CAST(date_trunc('month', scored_at) AS DATE) AS period, model_version, count(*) AS predictions,
       count_if(credit_score IS NULL OR balance IS NULL) AS null_features, avg(churn_prob) AS mean_prob,
       count_if(exited IS NOT NULL) AS known_outcomes
FROM churn_scores GROUP BY 1, 2"""

MONITOR_DRIFT_SQL = """
WITH base AS (
  SELECT avg(age) AS age, avg(balance) AS balance, avg(credit_score) AS credit_score,
         avg(est_salary) AS est_salary, avg(churn_prob) AS churn_prob
  FROM churn_scores WHERE CAST(scored_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
m AS (
  SELECT CAST(date_trunc('month', scored_at) AS DATE) AS month, model_version,
         avg(age) AS age, avg(balance) AS balance, avg(credit_score) AS credit_score,
         avg(est_salary) AS est_salary, avg(churn_prob) AS churn_prob
  FROM churn_scores GROUP BY 1, 2)
""" + "\nUNION ALL\n".join(
    f"SELECT m.month, m.model_version, '{f}' AS feature, m.{f} AS period_mean, base.{f} AS baseline_mean, "
    f"m.{f} - base.{f} AS drift FROM m, base" for f in DRIFT_FEATURES)

MONITOR_PERFORMANCE_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', scored_at) AS DATE) AS month, model_version,
         count_if(predicted_churn = 1 AND exited = 1) AS tp, count_if(predicted_churn = 1 AND exited <> 1) AS fp,
         count_if(predicted_churn <> 1 AND exited <> 1) AS tn, count_if(predicted_churn <> 1 AND exited = 1) AS fn
  FROM churn_scores WHERE exited IS NOT NULL GROUP BY 1, 2)
SELECT month, model_version, tp + fp + tn + fn AS n, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy FROM c"""

ML_PREPARE_FEATURES_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', max(scored_at)) - INTERVAL 12 MONTH AS TIMESTAMP) AS cut FROM churn_scores),
tr AS (SELECT s.* FROM churn_scores s, c WHERE s.scored_at < c.cut),
med AS (SELECT quantile_disc(credit_score, 0.5) AS mc, quantile_disc(balance, 0.5) AS mb FROM tr),
f AS (
  SELECT s.score_id, s.scored_at, s.geography, CAST(s.age AS DOUBLE) AS age,
         coalesce(s.balance, med.mb) AS balance, CAST(coalesce(s.credit_score, med.mc) AS DOUBLE) AS credit_score,
         s.est_salary
  FROM churn_scores s, med),
st AS (
  SELECT avg(age) AS ma, stddev_pop(age) AS sa, avg(balance) AS mb, stddev_pop(balance) AS sb,
         avg(credit_score) AS mc, stddev_pop(credit_score) AS sc, avg(est_salary) AS me, stddev_pop(est_salary) AS se
  FROM f, c WHERE f.scored_at < c.cut)
SELECT score_id,
       CASE WHEN sa = 0 THEN 0 ELSE (age - ma) / sa END AS z_age,
       CASE WHEN sb = 0 THEN 0 ELSE (balance - mb) / sb END AS z_balance,
       CASE WHEN sc = 0 THEN 0 ELSE (credit_score - mc) / sc END AS z_credit_score,
       CASE WHEN se = 0 THEN 0 ELSE (est_salary - me) / se END AS z_est_salary,
       CAST(coalesce(geography = 'Colombia', false) AS INTEGER) AS geo_Colombia,
       CAST(coalesce(geography = 'Mexico', false) AS INTEGER) AS geo_Mexico,
       CAST(coalesce(geography = 'Spain', false) AS INTEGER) AS geo_Spain
FROM f, st"""
