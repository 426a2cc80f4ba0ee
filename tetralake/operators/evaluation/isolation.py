"""Row-level isolation of scorer errors.

An error in a Column expression fails the whole job, and Spark cannot catch it per row, so the
cases are bisected until each failing case is isolated.
"""

import logging
from functools import reduce

from pyspark.errors import AnalysisException, PySparkException, UnknownException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralake.models.calls import describe_error
from tetralake.operators.evaluation.judges import Judge, assess_all
from tetralake.operators.evaluation.scoring import Scorer, rule
from tetralake.sources.scratch import materialize

log = logging.getLogger(__name__)


class ScorerFailed(Exception):
    """Raised when a scorer fails entirely, or on too many cases to isolate."""


def assess_with_error_isolation(
    cases: DataFrame, scorer: Scorer | Judge, *extra_cols: str, max_trials: int
) -> DataFrame:
    """Run `assess_all` for one scorer, setting `error` only on the cases where it raises.

    Isolating one bad case out of n uses about 2 log2(n) of the `max_trials`. Judges record their
    own failed calls, so any exception fails the whole judge. Cluster errors are re-raised as is.
    """
    results, pending_buckets = [], [(0, 1)]
    for _ in range(max_trials):
        remainder, modulus = pending_buckets.pop()
        bucket = cases.filter(
            F.pmod(F.xxhash64("trace_id"), F.lit(modulus)) == remainder
        )
        try:
            results.append(materialize(assess_all(bucket, [scorer], *extra_cols)))
        except UnknownException:
            raise
        except PySparkException as error:
            reason = describe_error(error)
            if isinstance(error, AnalysisException) or isinstance(scorer, Judge):
                break
            if bucket.count() > 1:
                pending_buckets += [
                    (remainder, 2 * modulus),
                    (remainder + modulus, 2 * modulus),
                ]
            else:
                results.append(
                    assess_all(
                        bucket, [make_failing_scorer(scorer.name, reason)], *extra_cols
                    )
                )
        if not pending_buckets:
            return reduce(DataFrame.unionByName, results)
    log.error("the scorer %s failed: %s", scorer.name, reason)
    raise ScorerFailed(reason)


def make_failing_scorer(name: str, reason: str) -> Scorer:
    """Build a scorer that returns a null verdict with `reason` as its error."""
    return rule(name, F.lit(None), {"error": F.lit(reason)})
