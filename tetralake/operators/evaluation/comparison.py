"""Record-level comparison of two evaluation runs."""

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralake.operators.evaluation.feedback import latest_value_where
from tetralake.operators.relational import skew_join
from tetralake.sources.scratch import materialize

_SIDES = ("baseline", "candidate")


def paired_verdicts(
    assessments: DataFrame,
    baseline: str,
    candidate: str,
    assessors: Sequence[str] = ("judge",),
) -> DataFrame:
    """Return each run's latest verdict and trace ID per record and scorer.

    Includes the candidate's rationale. Both runs are pivoted in one aggregation to avoid a join.
    """
    run_col, agg_exprs = F.col("run_id"), []
    for side, run_id in zip(_SIDES, (baseline, candidate)):
        agg_exprs.append(latest_value_where("passed", run_col == run_id).alias(side))
        agg_exprs.append(
            latest_value_where("trace_id", run_col == run_id).alias(f"{side}_trace_id")
        )
    return (
        assessments.where(
            run_col.isin(baseline, candidate) & F.col("assessor").isin(*assessors)
        )
        .where("record_id IS NOT NULL")
        .groupBy("record_id", "scorer")
        .agg(
            *agg_exprs,
            latest_value_where("rationale", run_col == candidate).alias("rationale"),
        )
    )


def compare_runs(paired: DataFrame) -> DataFrame:
    """Count improved and regressed records and compute the change in pass rate per scorer."""
    metrics = {
        "paired": "count(baseline = candidate)",
        "improved": "count_if(NOT baseline AND candidate)",
        "regressed": "count_if(baseline AND NOT candidate)",
        "baseline_only": "count_if(baseline IS NOT NULL AND candidate IS NULL)",
        "candidate_only": "count_if(baseline IS NULL AND candidate IS NOT NULL)",
        "baseline_rate": "avg(int(baseline))",
        "candidate_rate": "avg(int(candidate))",
        "rate_change": "avg(int(candidate)) - avg(int(baseline))",
    }
    return paired.groupBy("scorer").agg(
        *(F.expr(sql).alias(name) for name, sql in metrics.items())
    )


def regressions(paired: DataFrame, traces: DataFrame) -> DataFrame:
    """Return records that passed in the baseline but failed in the candidate, with both emails."""
    regressed = materialize(paired.where("baseline AND NOT candidate"))
    id_cols, email_cols = (
        [f"{side}_{name}" for side in _SIDES] for name in ("trace_id", "email")
    )
    ids = regressed.select(F.explode(F.array(*id_cols)).alias("trace_id")).distinct()
    emails = skew_join(
        traces.select("trace_id", "outputs.email"), ids, ["trace_id"], "left_semi"
    )
    emails = materialize(emails.distinct())
    for id_col, email_col in zip(id_cols, email_cols):
        regressed = skew_join(
            regressed, emails.toDF(id_col, email_col), [id_col], "left"
        )
    return regressed.select("record_id", "scorer", *id_cols, *email_cols, "rationale")


def bootstrap_change_interval(
    paired: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Compute the mean paired difference per scorer, with a bootstrap confidence interval.

    Each difference is 1, 0 or -1, so resampling n pairs is one multinomial draw over three counts.
    The bootstrap therefore runs on the counts, and its cost is independent of the record count.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_interval(
        scorer: str, num_pairs: int, improved: int, regressed: int
    ) -> np.ndarray:
        rng = np.random.default_rng([seed, zlib.crc32(scorer.encode())])
        probabilities = (
            np.array([improved, regressed, num_pairs - improved - regressed])
            / num_pairs
        )
        resamples = rng.multinomial(num_pairs, probabilities, size=num_resamples)
        return np.quantile((resamples[:, 0] - resamples[:, 1]) / num_pairs, quantiles)

    @F.pandas_udf("array<double>")
    def bootstrap(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [compute_interval(*row) for row in counts.itertuples(index=False)]
        )

    interval = bootstrap(F.struct("scorer", "paired", "improved", "regressed"))
    return (
        compare_runs(paired)
        .where("paired > 0")
        .withColumns(
            {
                "limits": interval,
                "mean_change": F.expr("(improved - regressed) / paired"),
            }
        )
        .selectExpr(
            "scorer",
            "paired",
            "mean_change",
            "least(limits[0], mean_change) AS ci_low",
            "greatest(limits[1], mean_change) AS ci_high",
        )
    )
