"""Build call trees from the parent ids of a trace's spans.

Each trace is a single row, so building its tree needs no shuffle. The traversal runs in Python
because Spark's array and map lookups are linear, which would take quadratic time on large traces.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tetralake.operators.relational import spread

_SPAN_NODES_TYPE = pa.list_(
    pa.struct(
        {
            "span_id": pa.string(),
            "depth": pa.int32(),
            "call_path": pa.string(),
            "children": pa.int32(),
        }
    )
)


def compute_call_paths(traces: DataFrame) -> DataFrame:
    """Return `(trace_id, span_id, depth, call_path, children)` per span of each distinct trace.

    For duplicate span ids, the first occurrence is kept. Depth and path are null for spans that
    are unreachable from a root, which indicates a missing parent or a cycle.
    """

    @F.arrow_udf(from_arrow_type(_SPAN_NODES_TYPE))
    def build_span_nodes(ids: pa.Array, parents: pa.Array, names: pa.Array) -> pa.Array:
        return pa.array(
            map(_walk, *(arr.to_pandas() for arr in (ids, parents, names))),
            _SPAN_NODES_TYPE,
        )

    span_links = traces.select(
        "trace_id", "spans.span_id", "spans.parent_id", "spans.name"
    )
    deduplicated = spread(span_links.where("array_size(span_id) > 0").distinct())
    return deduplicated.select(
        "trace_id", F.inline(build_span_nodes("span_id", "parent_id", "name"))
    )


def _walk(ids: list, parents: list, names: list) -> list[tuple]:
    name_by_id, children = {}, defaultdict(list)
    for span_id, parent_id, name in zip(ids, parents, names):
        if span_id is not None and span_id not in name_by_id:
            name_by_id[span_id] = name or ""
            children[parent_id].append(span_id)
    visited = [(root, 0, name_by_id[root]) for root in children[None]]
    for span_id, depth, path in visited:
        visited += [
            (child, depth + 1, f"{path}/{name_by_id[child]}")
            for child in children[span_id]
        ]
    depth_and_path = {span_id: (depth, path) for span_id, depth, path in visited}
    return [
        (span_id, *depth_and_path.get(span_id, (None, None)), len(children[span_id]))
        for span_id in name_by_id
    ]
