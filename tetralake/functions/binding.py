"""Let bindings for reusing an intermediate value within an expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it.

    Spark's subexpression elimination does not apply inside lambdas or across conditional branches.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def let_sql(name: str, value: str, body: str) -> str:
    """Build the SQL equivalent of `let`, binding `value` to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
