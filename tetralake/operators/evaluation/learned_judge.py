"""A lightweight judge trained on recorded verdicts, so that later runs need no LLM calls."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tetralake.functions.text import tokens
from tetralake.operators.evaluation.feedback import latest_value_where

_NUM_FEATURES = 2**14
_ENDING_CHARACTERS = 200
_PROBABILITY_DECIMALS = 4


def get_labelled_emails(
    traces: DataFrame, assessments: DataFrame, scorers: Sequence[str]
) -> DataFrame:
    """Return distinct successful emails with a `labels` map of scorer to latest judge verdict."""
    scorer = F.col("scorer")
    verdicts = F.array(
        *(latest_value_where("passed", scorer == name) for name in scorers)
    )
    labels = (
        assessments.filter((F.col("assessor") == "judge") & scorer.isin(*scorers))
        .groupBy("trace_id")
        .agg(F.map_from_arrays(F.lit(list(scorers)), verdicts).alias("labels"))
    )
    emails = traces.filter("status = 'OK'").select(
        "trace_id", "run_id", "outputs.email"
    )
    return (
        emails.filter("email IS NOT NULL").distinct().join(labels, "trace_id", "left")
    )


def with_terms(emails: DataFrame) -> DataFrame:
    """Replace `email` with `terms`: tokens, closing tokens, punctuation and uppercase ratio bin."""

    def add_prefix(prefix: str, terms: Column) -> Column:
        return F.transform(terms, lambda term: F.concat(F.lit(prefix), term))

    email = F.col("email")
    upper_ratio = F.try_divide(
        F.length(F.regexp_replace(email, r"\P{Lu}+", "")), F.length(email)
    )
    upper_bin = F.array(F.floor(F.coalesce(upper_ratio, F.lit(0)) * 5).cast("string"))
    terms = F.concat(
        tokens(email),
        add_prefix("closing:", tokens(F.right(email, F.lit(_ENDING_CHARACTERS)))),
        F.array_distinct(
            F.regexp_extract_all(email, F.lit(r"[^\p{L}\p{N}\s]{1,2}"), 0)
        ),
        add_prefix("capitals:", upper_bin),
    )
    return emails.withColumn("terms", terms).drop("email")


def train(examples: DataFrame, scorer: str) -> PipelineModel:
    """Fit a sparse logistic regression on `terms`. Without labels, return an empty pipeline."""
    label = F.col("labels")[scorer].cast("double").alias("label")
    labelled = examples.select("terms", label).filter("label IS NOT NULL")
    num_labelled = labelled.count()
    if not num_labelled:
        return PipelineModel([])
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    # Regularisation suppresses spurious correlations and scales with 1 / sqrt(sample size).
    classifier = LogisticRegression(
        family="binomial",
        regParam=1.5 / num_labelled**0.5,
        elasticNetParam=0.5,
        maxIter=15,
    )
    return Pipeline(stages=[hashing_tf, classifier]).fit(labelled)


def predict(judges: Mapping[str, PipelineModel], examples: DataFrame) -> DataFrame:
    """Return one row per example and `scorer`, with `pass_probability` and `predicted_pass`."""
    passthrough_cols = [name for name in examples.columns if name != "terms"]
    pred_cols = []
    for index, (scorer, judge) in enumerate(judges.items()):
        probability = (
            vector_to_array(F.col("probability"))[1] if judge.stages else F.lit(0.5)
        )
        pred = F.struct(
            F.lit(scorer).alias("scorer"), probability.alias("pass_probability")
        )
        pred_cols.append(f"guess_{index}")
        examples = judge.transform(examples).select(
            *examples.columns, pred.alias(pred_cols[-1])
        )
    predictions = examples.select(*passthrough_cols, F.inline(F.array(*pred_cols)))
    return predictions.withColumn("predicted_pass", F.col("pass_probability") >= 0.5)


def compute_holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the labelled row count and ROC AUC against `recorded_pass` for each scorer.

    Probabilities are rounded first, which caps the cumulative sum at about 10,000 rows per scorer.
    """
    rounded = F.round("pass_probability", _PROBABILITY_DECIMALS).alias("p")
    bins = predictions.groupBy("scorer", rounded).agg(
        F.count_if("recorded_pass").alias("passes"),
        F.expr("count_if(NOT recorded_pass) AS fails"),
    )
    negatives_below = (
        F.sum("fails").over(Window.partitionBy("scorer").orderBy("p"))
        - F.col("fails") / 2
    )
    return (
        bins.withColumn("beaten", negatives_below)
        .groupBy("scorer")
        .agg(
            F.expr("sum(passes + fails) AS labelled"),
            F.expr(
                "try_divide(sum(passes * beaten), double(sum(passes)) * sum(fails)) AS auc"
            ),
        )
    )
