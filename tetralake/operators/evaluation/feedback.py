"""Reports on recorded assessments.

An assessor may assess a trace more than once. Only the latest assessment counts, even if it is an
error with no verdict. Keeping the latest also deduplicates rows that were delivered twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tetralake.operators.relational import get_latest_per_key

ASSESSMENT_RECENCY_ORDER = ("created_ms", "assessment_id")


def standing(assessments: DataFrame, assessor: str, *columns: str) -> DataFrame:
    """Return `trace_id`, `scorer` and `columns` from the assessor's latest assessments."""
    keys = ["trace_id", "scorer"]
    filtered = assessments.filter(F.col("assessor") == assessor)
    latest = get_latest_per_key(
        filtered.select(*keys, *columns, *ASSESSMENT_RECENCY_ORDER),
        keys,
        ASSESSMENT_RECENCY_ORDER,
    )
    return latest.drop(*ASSESSMENT_RECENCY_ORDER)


def verdict_counts() -> list[Column]:
    """Return the `scored` and `passes` aggregate expressions over the `passed` column."""
    return [F.count("passed").alias("scored"), F.count_if("passed").alias("passes")]


def with_pass_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("pass_rate", F.try_divide("passes", "scored"))


def compute_run_metrics(verdicts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute counts, pass rate and `extra_aggs` per run and scorer, given the latest verdicts."""
    grouped = verdicts.filter("run_id IS NOT NULL").groupBy("run_id", "scorer")
    assessed = F.count("*").alias("assessed")
    errors = F.count("error").alias("errors")
    return with_pass_rate(grouped.agg(assessed, *verdict_counts(), errors, *extra_aggs))


def compute_agreement(assessments: DataFrame) -> DataFrame:
    """Compute the judge vs. human confusion matrix, agreement and Cohen's kappa per scorer."""
    conditions = {
        "both_pass": "judge AND human",
        "both_fail": "NOT judge AND NOT human",
        "judge_only_pass": "judge AND NOT human",
        "human_only_pass": "NOT judge AND human",
    }
    counts = (
        _pivot_verdicts(assessments)
        .filter("judge IS NOT NULL AND human IS NOT NULL")
        .groupBy("scorer")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
            F.expr("avg(int(judge = human)) AS agreement"),
            F.expr("""avg(int(judge)) * avg(int(human))
                + avg(int(NOT judge)) * avg(int(NOT human)) AS chance"""),
        )
    )
    kappa = F.expr("round(try_divide(agreement - chance, 1 - chance), 9)")
    return counts.withColumn("kappa", kappa).drop("chance")


def compute_quality_by_manager(
    assessments: DataFrame, traces: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate judge verdicts on customer emails by account manager and scorer.

    Verdicts are pre-aggregated per customer so that high-volume customers do not skew the join
    with `accounts`.
    """
    verdicts = standing(assessments, "judge", "passed").filter("passed IS NOT NULL")
    customers = traces.select("trace_id", "inputs.customer_name").distinct()
    return (
        verdicts.join(customers, "trace_id")
        .groupBy("customer_name", "scorer")
        .agg(*verdict_counts())
        .join(accounts.select("customer_name", "account_manager"), "customer_name")
        .groupBy("account_manager", "scorer")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("scored").alias("scored"),
            F.expr("sum(scored - passes) AS failures"),
            F.expr("sum(passes) / sum(scored) AS pass_rate"),
        )
    )


def sample_for_review(assessments: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Sample judged traces that have no human assessment, stratified by scorer and verdict.

    Rows are ranked by a seeded hash, so the sample is deterministic regardless of row order, and
    each task shuffles only its top `per_stratum` candidates for each stratum.
    """
    strata = ["scorer", "passed"]
    candidates = _pivot_verdicts(assessments).filter(
        "judge IS NOT NULL AND NOT seen_by_human"
    )
    candidates = candidates.select("scorer", F.col("judge").alias("passed"), "trace_id")
    sort_key = F.xxhash64(F.lit(seed), "scorer", "trace_id")
    stratum_window = Window.partitionBy(*strata).orderBy(sort_key, "trace_id")
    ranked = candidates.withColumn("draw", F.row_number().over(stratum_window))
    stratum_sizes = candidates.groupBy(*strata).agg(
        F.count("trace_id").alias("stratum_size")
    )
    sample = ranked.filter(F.col("draw") <= per_stratum).join(stratum_sizes, strata)
    return sample.select(*strata, "draw", "trace_id", "stratum_size")


def latest_value_where(value: Column | str, condition: Column) -> Column:
    """Return an aggregate that selects `value` from the latest assessment matching `condition`."""
    return F.max_by(value, F.when(condition, F.struct(*ASSESSMENT_RECENCY_ORDER)))


def _pivot_verdicts(assessments: DataFrame) -> DataFrame:
    """Pivot the latest `judge` and `human` verdicts per trace and scorer in one aggregation."""
    assessor = F.col("assessor")
    return assessments.groupBy("trace_id", "scorer").agg(
        *(
            latest_value_where("passed", assessor == name).alias(name)
            for name in ("judge", "human")
        ),
        F.bool_or(assessor == "human").alias("seen_by_human"),
    )
