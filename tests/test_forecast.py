"""Forecasts of who leaves within 90 days, judged by who did."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from churnlens import catalog
from churnlens.plans import forecast, model

from conftest import data_dir


def test_early_warning_tells_who_leaves(spark):
    examples = catalog.churn_training_set(spark, data_dir("sf0.1")).cache()
    newest = examples.where(F.col("snapshot") == F.lit(forecast.SNAPSHOTS[-1]).cast("date"))
    scores = forecast.early_warning(examples).cache()
    assert scores.count() == newest.count() == scores.where("leave_probability between 0 and 1").count()
    auc = model.roc_auc(scores.withColumnRenamed("leave_probability", "churn_probability"), newest.withColumnRenamed("left_90d", "is_churned"))
    share, mean = newest.agg(F.avg("left_90d")).first()[0], scores.agg(F.avg("leave_probability")).first()[0]
    assert auc > 0.65, auc
    assert share / 2 < mean < 2 * share, (share, mean)


def test_early_warning_ignores_what_was_not_known(spark):
    """Outcomes behind the last snapshot to learn from, the scored rows' own included, change no score."""
    examples = catalog.churn_training_set(spark, data_dir("sf0.001"))
    late = F.col("snapshot") > F.lit(forecast.LEARN_UNTIL).cast("date")
    turned = examples.withColumn("left_90d", F.when(late, 1 - F.col("left_90d")).otherwise(F.col("left_90d")))
    assert sorted(forecast.early_warning(examples).collect()) == sorted(forecast.early_warning(turned).collect())


def test_more_accounts_are_learned_from_without_more_rows(spark, monkeypatch):
    """Accounts made up for the test, each four times: those that stopped paying leave."""
    fitted, fit = [], Pipeline.fit

    def seen(pipeline, rows):
        fitted.append(rows.agg(F.count("*"), F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first())
        return fit(pipeline, rows)

    monkeypatch.setattr(Pipeline, "fit", seen)
    once = spark.range(600).select(
        F.concat(F.lit("A"), "id").alias("customer_id"), F.expr("if(id % 3 = 0, date'2023-10-01', date'2023-05-01')").alias("snapshot"),
        F.lit("Pro").alias("plan"), (F.col("id") % 50).cast("int").alias("tenure_days"), F.expr("if(id % 2 = 0, 0L, 3L)").alias("payments_90d"),
        F.expr("if(id % 2 = 0, 0D, 30D)").alias("spend_90d"), F.expr("if(id % 2 = 0, null, 9)").alias("days_since_payment"),
        F.expr("if(id % 2 = 0, 1, 0)").alias("left_90d"))
    scores = [{r.customer_id: r.leave_probability for r in forecast.early_warning(rows).collect()}
              for rows in (once, once.crossJoin(spark.range(4)).drop("id"))]
    (rows, weight, left), more = fitted
    assert rows < weight == 400 and left == 200
    assert tuple(more) == (rows, 4 * weight, 4 * left)
    assert len(scores[0]) == 200 and scores[0].keys() == scores[1].keys()
    for s in scores:
        assert all((p > 0.8) if int(c[1:]) % 2 == 0 else (p < 0.2) for c, p in s.items())
