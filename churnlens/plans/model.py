"""Churn risk model: account and payment features, a Spark ML classifier
trained on the labelled accounts, probabilities for held-out accounts.

Features come from clean accounts (plan, age, tenure) and clean payments
(count, spend, active months, recency).  Accounts whose id ends in 0 or 5
are held out: they are excluded from training and get a churn probability.
Training and scoring are distributed (Spark ML gradient-boosted trees over
a VectorAssembler pipeline), so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.expressions import TENURE_AS_OF
from churnlens.plans.analytics import customer_spend_profile
from churnlens.session import checkpoint_root

NUMERIC_FEATURES = ["age", "tenure_days", "txn_count", "total_spend", "avg_amount_f",
                    "active_months", "recency_days", "span_days", "months_since_first"]
CATEGORICAL_FEATURES = ["plan", "age_group"]
# Ranges of a number that the trees tell apart, and how far, as a share of all rows, their bounds may be off.
BINS, BIN_ERROR = 32, 0.001


def is_held_out(customer_id: str = "customer_id") -> F.Column:
    return F.substring(F.col(customer_id), -1, 1).isin("0", "5")


def churn_features(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """One feature row per clean account (label is_churned kept aside).

    Recency is measured to the fixed date that tenure is measured to, so it
    depends neither on the day of the run nor on other accounts."""
    prof = customer_spend_profile(customers, transactions)
    prof = prof.withColumn("_end", F.lit(TENURE_AS_OF).cast("date")).join(
        customers.select("customer_id", "age"), "customer_id")
    never = F.col("last_txn_date").isNull()
    return prof.select(
        "customer_id", "is_churned", "plan",
        F.coalesce("age_group", F.lit("none")).alias("age_group"),
        F.coalesce(F.col("age").cast("double"), F.lit(-1.0)).alias("age"),
        F.col("tenure_days").cast("double").alias("tenure_days"),
        F.col("txn_count").cast("double").alias("txn_count"),
        F.log1p("total_spend").alias("total_spend"),
        F.coalesce("avg_amount", F.lit(0.0)).alias("avg_amount_f"),
        F.col("active_months").cast("double").alias("active_months"),
        F.when(never, 10000.0).otherwise(F.datediff("_end", "last_txn_date").cast("double"))
        .alias("recency_days"),
        F.when(never, -1.0).otherwise(F.datediff("last_txn_date", "first_txn_date").cast("double"))
        .alias("span_days"),
        F.when(never, -1.0).otherwise(F.months_between("_end", "first_txn_date"))
        .alias("months_since_first"))


def churn_probability(train: DataFrame, score: DataFrame, numeric: list[str], categorical: list[str], seed: int = 7,
                      few_features: bool = False) -> DataFrame:
    """Learns ``label`` from the features of ``train`` and adds ``churn_probability``
    to the rows of ``score``; it is 0.5 if there is nothing to learn from.

    Trees tell only a few ranges of each number apart.  With ``few_features``, many
    rows are therefore alike to them, and are learned from as one that weighs as
    much: the passes of the fit then hardly grow with the number of rows."""
    if train.isEmpty():
        return score.withColumn("churn_probability", F.lit(0.5))
    columns = score.columns
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=25, maxDepth=4, maxBins=BINS,
                        stepSize=0.1, subsamplingRate=0.8, seed=seed)
    if few_features:
        ranges = QuantileDiscretizer(numBuckets=BINS, relativeError=BIN_ERROR, inputCols=numeric,
                                     outputCols=[f"{c}_range" for c in numeric]).fit(train)
        numeric = ranges.getOutputCols()
        # As plain numbers: Spark marks ranges as categories, which trees take in any order.
        train, score = (ranges.transform(df).withColumns({c: F.col(c) + 0 for c in numeric}) for df in (train, score))
        train = alike_rows(train, [*numeric, *categorical, "label"]).checkpoint()
        # Each tree learns from all rows, as a sample would take or leave all that are alike.
        gbt.setWeightCol("weight").setSubsamplingRate(1.0)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features")
    model = Pipeline(stages=[*indexers, encoder, assembler, gbt]).fit(train)
    return (model.transform(score).withColumn("churn_probability", vector_to_array("probability")[1].cast("double"))
            .select(*columns, "churn_probability"))


def alike_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row for all that are equal in ``columns``, with their number as ``weight``; in
    a fixed order within each partition, since the fit samples rows by position."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("weight")).sortWithinPartitions(*columns)


def churn_risk_scores(customers: DataFrame, transactions: DataFrame, seed: int = 7) -> DataFrame:
    """(customer_id, churn_probability) for every held-out account."""
    # Materialise the features once in the checkpoint folder: fitting makes
    # several passes and scoring another, none of which should repeat the
    # cleaning lineage.
    checkpoint_root(customers.sparkSession)
    feats = churn_features(customers, transactions).checkpoint()
    train = feats.where(~is_held_out()).withColumn("label", F.col("is_churned").cast("double"))
    return (churn_probability(train, feats.where(is_held_out()), NUMERIC_FEATURES, CATEGORICAL_FEATURES, seed)
            .select("customer_id", "churn_probability"))


def roc_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of scores against labels (held-out check)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    joined = scores.join(labels.select("customer_id", F.col("is_churned").cast("double").alias("label")),
                         "customer_id")
    return BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label",
                                         metricName="areaUnderROC").evaluate(joined)
