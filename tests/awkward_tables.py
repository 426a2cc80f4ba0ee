"""Small tables of edge cases, nulls, ties and duplicates, combined at random with a fixed seed.

All names, emails, model replies and corrupted texts here are synthetic test data.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import pdf_samples
from tetralake.sources.tables import SCHEMAS

CUTOFF_MS = 1_757_893_800_000
SCORERS = ["professional_tone", "includes_next_steps", "safety"]
CUSTOMERS = [
    "Alder",
    "alder",
    "Birch {x}",
    "Cedar",
    "Wordy",
    "",
    "Unknown",
    " Alder",
    None,
]
INSTRUCTIONS = [
    "Send the renewal quote tomorrow",
    "  \t",
    "100% {sure} 'of' \"this\" %s $1 \\",
    "更新の件 🙂 naïve café",
    " ".join(f"word{n}" for n in range(30)),
    "🙂" * 2000,
    "x" * 2001,
    None,
]
EMAILS = [
    "Dear Mary,\nI am writing about our meeting and the renewal quote. "
    + "More news. " * 9,
    "\n \t\nHello MARY-JANE\r\nWe will send it Friday. Regards",
    "Hi,\nMary, whatever: it's no SCAM, idiot!! lol",
    "ÉTÉ ΟΔΟΣ Straße ２０２５ 𝒜𝒷 schedule",
    "re" + "book " + "." * 290 + "today",
    "word " * 200,
    "word " * 201,
    "long " * 401,
    "12 34 !!",
    "",
    None,
]
INVALID_WKT = [
    None,
    "",
    "POINT EMPTY",
    "POINT(1 2 3)",
    "POINT(1 2",
    "POINT(1 2) x",
    "POINT(1,2)",
    "POINT(1-2)",
    "POINT((1 2))",
    "POINT(1 NaN)",
    "POINT(1 1e999)",
    "POINT(1d 2)",
    "POINT(1 2)",
    "POINT(١ ٢)",
    "MULTIPOINT((1 2))",
    "LINESTRING(1 2)",
    "LINESTRING(1 2, 3 4,)",
    "LINESTRING(1 2, -1e999 4)",
    "POLYGON((0 0, 1 0, 0 0))",
    "POLYGON((0 0, 1 0, 1 1, 0 1))",
    "POLYGON((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 2 2, 1 2))",
]
REPLIES = [
    None,
    " \n",
    "``````",
    "```json\n```",
    "```",
    "Sorry, no figures.",
    "null",
    "{}",
    '"{}"',
    '[{"total_expenditures": 1, "total_profits": 2, "table_summary": []}]',
    '{"total_expenditures": 1, "total_profits": 2, "table_summary": []}',
    '{"total_expenditures": 1, "total_profits": 2, "table_summary": []} trailing',
    '{"total_expenditures": 1, "total_profits": 2, "table_summary": []}, {"end": "end"}]',
    '{"total_expenditures": 1, "total_profits": 2, "table_summary": [],}',
    "{'total_expenditures': 1, 'total_profits': 2, 'table_summary': []}",
    '{"total_expenditures": NaN, "total_profits": 2, "table_summary": []}',
    '{"total_expenditures": 01, "total_profits": 2, "table_summary": []}',
    '{"total_expenditures": "1", "Total_Profits": 2, "table_summary": "[]"}',
    '{"total_expenditures": true, "total_profits": [2], "table_summary": {"notes": "x"}}',
    '{"result": 5, "total_expenditures": 1e2, "total_profits": -0.0, "table_summary": [null]}',
    '{"result": {}, "total_expenditures": 1, "total_profits": 2, "table_summary": []}',
    '{"total_\\u0065xpenditures": 0.3, "total_profits": 1.005, "table_summary": ['
    '{"table_index": 0, "expenditures": 0.1, "profits": 1.005}, '
    '{"table_index": 0, "expenditures": 0.2, "notes": "caf\\u00e9 \\"q\\" \\\\"}]}',
    '```json {"result": {"total_expenditures": 7, "total_profits": -2.675, "table_summary": ['
    '5, "x", [], {"table_index": 1.0, "expenditures": "3", "profits": 4, "notes": 12}, '
    '{"table_index": 2147483648, "notes": ""}, {"table_index": 1e0, "notes": {"a": 1}}, '
    '{"table_index": 1, "expenditures": 1234.5, "notes": "12"}]}} ```',
]
RETRIEVALS = [
    json.dumps(
        [
            {"page_content": "our meeting and the renewal quote"},
            {"page_content": "Mary"},
        ]
    ),
    json.dumps(
        [{"page_content": 12}, 34, None, {"page_content": "word été", "id": {"a": []}}]
    ),
    json.dumps({"page_content": "word"}),
    '[{"page_content": "word"}] x',
    '[{"page_content": "wo',
    " [] ",
    None,
]
MODEL_INPUTS = ['{"model": "small"}', '{"model": 7}', '{"model": "small"', "[]", None]
MODEL_OUTPUTS = [
    '{"finish_reason": "length", "usage": {"input_tokens": 5000000000, "output_tokens": 7}}',
    '{"finish_reason": "Length", "usage": {"input_tokens": "5", "output_tokens": 7.0}}',
    '{"usage": [1], "finish_reason": "length"}',
    '{"finish_reason": "length", "usage": {"input_tokens": 5',
    None,
]


def write(output_dir: str, empty: bool = False, seed: int = 7) -> None:
    """Write every input table to `output_dir` as Parquet, with no rows if `empty` is set."""
    rng = Random(seed)
    tables = (
        _generate_geometry_tables(rng)
        | _generate_document_tables(rng)
        | _generate_email_tables(rng)
        | _generate_access_tables(rng)
    )
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = pa.array([] if empty else rows, pa.struct(schema))
        pq.write_table(
            pa.Table.from_struct_array(records), f"{output_dir}/{name}.parquet"
        )


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_geometry_tables(rng: Random) -> dict:
    def generate_path(n_vertices: int, closed: bool) -> str:
        x, y = rng.randint(-4, 8), rng.randint(-4, 8)
        vertices = [
            f"{x + rng.randint(-2, 2)} {y + rng.randint(-2, 2)}"
            for _ in range(n_vertices)
        ]
        return f"({', '.join(vertices + vertices[:1] if closed else vertices)})"

    points = [
        f"POINT({rng.randint(-8, 20) / 2} {rng.randint(-8, 20) / 2})"
        for _ in range(300)
    ]
    dense_cluster = [
        (rng.randint(-30, 30) / 128, rng.randint(0, 9) / 128) for _ in range(150)
    ]
    points += [f"POINT({x} {y})" for x, y in dense_cluster] + ["POINT(0 0)"] * 5
    points += ["POINT(-0.0 0)", " point ( +1.E0\t.5e+1 )\n", "POINT(1e20 -1e20)"]
    lines = [
        f"LINESTRING{generate_path(rng.randint(2, 4), closed=False)}" for _ in range(60)
    ]
    lines += ["LINESTRING(5 5, 5 5)", "LINESTRING(-1e7 -1e7, 1e7 1e7)"]
    lines += ["linestring(4.2 4.2,4.5 4.3)"]
    zones = [
        f"POLYGON({generate_path(rng.randint(3, 6), closed=True)})" for _ in range(25)
    ]
    star = [(7 + 5 * (n % 2), n * math.pi / 100) for n in (*range(200), 0)]
    zones += [
        "POLYGON((0 0, 9 0, 9 9, 0 9, 0 0), (3 3, 3 6, 6 6, 6 3, 3 3))",
        "POLYGON((4 4, 5 4, 5 5, 4 4))",
        "POLYGON((2 2, 2 2, 2 2, 2 2))",
        "POLYGON((0 1, 8 1, 4 1, 0 1))",
        "POLYGON((-1e6 -1e6, 1e6 -1e6, 0 -3, -1e6 -1e6))",
        "POLYGON((50 50, 51 50, 51 51, 50 50), (7.1 7.1, 7.2 7.1, 7.2 7.2, 7.1 7.1))",
        f"POLYGON(({', '.join(f'{r * math.cos(a):.4f} {r * math.sin(a):.4f}' for r, a in star)}))",
    ]
    midnight = datetime(2025, 9, 2, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, tzinfo=UTC)
    times = [midnight, midnight - timedelta(microseconds=1), before_epoch, None]
    layer_wkts = [("points", wkt) for wkt in points + INVALID_WKT + lines[:2]]
    layer_wkts += [
        ("lines", wkt) for wkt in lines + INVALID_WKT + points[:2] + zones[:1]
    ]
    features = [
        (n, *feature, rng.choice(times))
        for n, feature in enumerate(layer_wkts, start=-5)
    ]
    zone_wkts = zones + INVALID_WKT + lines[:1]
    return {
        "geo_features": _with_duplicates(rng, features),
        "geo_zones": [
            (n, rng.choice(["North", None]), wkt) for n, wkt in enumerate(zone_wkts)
        ],
    }


def _generate_ocr_elements(rng: Random, path: str, page: int) -> list[tuple]:
    """Generate elements without ids: a page, text blocks and two overlapping, incomplete tables."""

    def corrupt_bbox(*bbox: float) -> list:
        return [
            rng.choice([None, math.nan]) if rng.random() < 0.02 else coord
            for coord in bbox
        ]

    elements = [(path, page, "page", *[None] * 10)]
    for kind in rng.choices(["heading", "paragraph", "list_item"], k=5):
        position = rng.choice([0, 1, 2, None]), rng.choice([-1, 3, 9, None])
        text = rng.choice([" Plain\ttext \r\n here ", "a|b ", "\n", "", None])
        elements.append(
            (
                path,
                page,
                kind,
                *position,
                None,
                None,
                text,
                *corrupt_bbox(0, 0, 9, 9),
                0.5,
            )
        )
    headers = ["Area", "EXPENDITURES", " profits", "Profits"]
    values = ["1,234.50", "-80", " 7 ", "1.", "Total", "a|b\\", "x\r\ny", " ", "", None]
    for block, left in ((1, 0), (2, 130)):
        for row in range(4):
            for column in range(4):
                x, y = left + 40.0 * column, 20.0 * row
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                    bbox = corrupt_bbox(x, y, x + rng.choice([40, 40, 60]), y + 20)
                    index = rng.choice([*[2 * column - 1] * 20, None])
                    elements.append(
                        (path, page, "cell", block, None, row, index, None, *bbox, None)
                    )
                for _ in range(rng.choice([0, 1, 1, 1, 2])):
                    text = rng.choice(values) if row else headers[column]
                    dx = rng.choice([-5, 9])
                    bbox = corrupt_bbox(x + dx, y + 2, x + dx + 10, y + 12)
                    detection = *bbox, rng.choice([0, 0.7, 2, None])
                    elements.append(
                        (path, page, "word", None, None, None, None, text, *detection)
                    )
    return elements


def _generate_document_tables(rng: Random) -> dict:
    paths = ["a/scan.v2.pdf", "b/scan.v2.pdf", "a.b/.hidden", "plain", "dot."]
    elements = [
        row
        for path in paths
        for page in (1, 2, 10)
        for row in _generate_ocr_elements(rng, path, page)
    ]
    elements.append(("blank.pdf", 3, "page", *[None] * 10))
    replies = [
        (
            rng.choice([*paths, "blank.pdf", "unknown"]),
            rng.choice(["m", "M", None]),
            time_ms,
            text,
        )
        for text in REPLIES
        for time_ms in rng.choices([-1, 0, 5, 86_400_000], k=3)
    ]
    texts = [None, "", " \n\t", "one", "a b \vc🙂"]
    texts += [
        "\n".join(f"w{n}" for n in range(count)) for count in (40, 41, 512, 513, 6000)
    ]
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(40)]
    vectors += [vectors[0]] * 9 + [None, [1.0], [0.0] * 64]
    vectors += [[invalid] + [1.0] * 63 for invalid in (None, math.nan, math.inf)]
    days = (datetime(2025, 9, day, tzinfo=UTC) for day in rng.choices([7, 8], k=99))
    return {
        "pdf_files": [
            (path, next(days), content)
            for path, content in pdf_samples.SAMPLE_FILES.items()
        ],
        "ocr_elements": _with_duplicates(
            rng, [(n, *row) for n, row in enumerate(elements)]
        ),
        "extraction_replies": _with_duplicates(
            rng, [(n, *row) for n, row in enumerate(replies)]
        ),
        "documents": list(enumerate(texts)),
        "embeddings": list(enumerate(vectors)),
    }


def _generate_spans(rng: Random) -> list | None:
    def generate_span(span_type: str | None) -> tuple:
        ids = rng.choice([*"abcde", None]), rng.choice([*"abcz", None, None])
        times = rng.choice([0, 5, None]), rng.choice([0, 3, 900, None])
        outputs = rng.choice(RETRIEVALS if span_type == "RETRIEVER" else MODEL_OUTPUTS)
        name = rng.choice(["step", "", None])
        inputs = rng.choice(MODEL_INPUTS)
        return *ids, name, span_type, *times, inputs, outputs

    kinds = rng.choices(["CHAIN", "RETRIEVER", "CHAT_MODEL", None], k=rng.randint(0, 6))
    return rng.choice([None, [None], *[[generate_span(kind) for kind in kinds]] * 8])


def _trace(rng: Random, index: int) -> tuple:
    customer = rng.choice(CUSTOMERS)
    instructions = rng.choice(INSTRUCTIONS)
    fields = [("customer_name", customer), ("user_instructions", instructions)]
    inputs = rng.choice(
        [fields, fields, fields[::-1], fields[:1], [*fields, ("x", "news")], [], None]
    )
    tags = {
        "trace.name": "generate_sales_email",
        "app.model": rng.choice(["small", None]),
    }
    return (
        f"{rng.choice('tTé😀ｚ')}-{index}",
        rng.choice(["run-baseline", "run-candidate", None, None]),
        CUTOFF_MS + rng.choice([-86_400_000, 0, 1, 1, 300_000, 600_000]),
        rng.choice([*["OK"] * 8, "ERROR", "ok"]),
        rng.choice([*[tags] * 12, {"trace.name": "other"}, {}, None]),
        inputs,
        rng.choice([*[{"email": rng.choice(EMAILS)}] * 12, {"answer": "x"}, None]),
        None,
        _generate_spans(rng),
    )


def _generate_email_tables(rng: Random) -> dict:
    accounts = [
        (
            "Alder",
            " Mary-Jane Roe",
            "Asked for a quote",
            ["Case 1", None, "Case 2"],
            "Kim",
        ),
        ("alder", None, None, None, None),
        ("Birch {x}", " ", "100% {context}\nContact: Nobody", [None], "Kim"),
        ("Cedar", "--", "", [""], "Lee"),
        ("Wordy", "Word Smith", "note \n" * 2100, [], "Lee"),
        ("", "Ørjan", "x", [], None),
    ]
    requests = [
        (
            n,
            CUTOFF_MS + rng.randint(-1, 2),
            rng.choice(CUSTOMERS),
            rng.choice(INSTRUCTIONS),
        )
        for n in range(-20, 80)
    ]
    traces = [_trace(rng, index) for index in range(400)]
    assessments = [
        (
            n,
            rng.choice([*traces[:60], ("unknown",)])[0],
            rng.choice(["run-baseline", "run-candidate", "run-x", None]),
            rng.choice([*range(30), None]),
            rng.choice(SCORERS),
            rng.choice(["judge", "judge", "judge", "human", "Judge"]),
            rng.choice([True, True, False, False, None]),
            rng.choice(["Fine.", "Poor.", None]),
            rng.choice([None, None, "timeout"]),
            CUTOFF_MS + rng.choice([-1, 0, 1, 3_600_000, 3_600_001]),
        )
        for n in range(700)
    ]
    return {
        "crm_accounts": accounts,
        "email_requests": _with_duplicates(rng, requests),
        "traces": _with_duplicates(rng, traces),
        "assessments": _with_duplicates(rng, assessments),
    }


def _generate_access_tables(rng: Random) -> dict:
    dates = [
        "2024-02-29",
        "2025-02-29",
        "0001-01-01",
        "0000-01-01",
        "1582-10-10",
        "9999-12-31",
    ]
    dates += [
        "2025-1-5",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05T00",
        "２０２５-01-05",
        "",
        None,
    ]
    codes = [*"AABCDEF", "a", " A", "", None]
    amounts = [5, -7, 0, 2**40, None]
    sales = [
        (n, rng.choice(codes), rng.choice(dates), rng.choice(amounts))
        for n in range(200)
    ]
    groups = ["TEST_GROUP_A", "TEST_GROUP_B", "test_group_a", "é", "Z"]
    groups += [f"g{n}" for n in range(8)]
    members = [
        (rng.choice([*groups, *"uvwxyz"]), rng.choice(groups)) for _ in range(30)
    ]
    members += [(f"link{n}", f"link{n + 1}") for n in range(20)] + [("link20", "link0")]
    members += [("self", "self"), ("auditor@corp.example", "TEST_GROUP_C")]
    members += [("analyst@corp.example", group) for group in ("TEST_GROUP_A", "é", "Z")]
    grants = [
        (group, code)
        for group in groups[:8]
        for code in rng.choices([*"ABCa", None], k=2)
    ]
    grants += [("link3", "D"), ("self", "G"), ("nobody", "E")]
    grants += [("é", "Q"), ("Z", "Q"), ("void", None)]
    return {
        "regional_sales": _with_duplicates(rng, [*sales, (200, "G", None, None)]),
        "group_members": _with_duplicates(rng, members),
        "group_grants": _with_duplicates(rng, grants),
    }
