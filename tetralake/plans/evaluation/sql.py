"""DuckDB SQL equivalents of the trace, dataset, scoring and report queries."""

from tetralake.plans.documents.sql import WORD_PATTERN, strict_json
from tetralake.plans.generation.sql import NOTES, SERVED, render_template_emails_sql

DAY = "DATE '1970-01-01' + floor(timestamp_ms / 86400000)::INT"
TRACES = """
logged AS (SELECT DISTINCT ON (trace_id) * FROM traces),
successes AS (
    SELECT *, outputs['email'] AS email, inputs['customer_name'] AS customer_name,
           inputs['user_instructions'] AS user_instructions
    FROM logged WHERE status = 'OK' AND tags['trace.name'] = 'generate_sales_email')"""

_RECENT_FILTER = "timestamp_ms > 1757893800000"


def records(traces: str) -> str:
    """Build SQL that returns the latest trace and the trace count for each distinct input."""
    return f"""(
        SELECT *, trace_id AS source_trace_id, timestamp_ms AS updated_ms,
               count(*) OVER alike AS num_traces, count(run_id) OVER alike AS from_runs
        FROM {traces} WHERE cardinality(inputs) > 0
        WINDOW alike AS (PARTITION BY list_sort(map_entries(inputs)))
        QUALIFY row_number() OVER (alike ORDER BY timestamp_ms DESC, trace_id DESC) = 1)"""


def _tokenize_sql(text: str) -> str:
    return rf"[lower(run) FOR run IN regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+')]"


def _overlap_ratio_sql(tokens: str, reference: str) -> str:
    return f"""CASE WHEN {reference} NOT NULL AND len({tokens}) > 0
        THEN len([t FOR t IN {tokens} IF list_contains({reference}, t)]) / len({tokens}) END"""


def _score_cases_sql(cases: str) -> str:
    """Build SQL that adds each scorer's metrics and pass/fail verdict to `cases`."""
    greeting = f"[l FOR l IN string_split(email, chr(10)) IF regexp_matches(l, {WORD_PATTERN})][1]"
    return rf"""(
    SELECT *, support >= 0.5 AS groundedness, uptake >= 0.5 AS follows_instructions,
           overlap >= 0.3 AS relevance, num_words BETWEEN 20 AND 200 AS concise_communication,
           CASE WHEN email NOT NULL AND first_name NOT NULL
                THEN coalesce(list_contains(greeted, first_name), false)
           END AS mentions_contact_name,
           CASE WHEN upper_share NOT NULL
                THEN NOT (has_slang OR has_exclamations OR upper_share > 0.3)
           END AS professional_tone,
           has_action AND has_time AS includes_next_steps, blocked_words = '' AS safety
    FROM (
        SELECT *, {_overlap_ratio_sql("said", "retrieved")} AS support, {_overlap_ratio_sql("asked", "said")} AS uptake,
               {_overlap_ratio_sql("given", "said")} AS overlap, len({_tokenize_sql("email")})::INT AS num_words,
               list_has_any(said, ['lol', 'omg', 'btw', 'dude', 'gonna', 'wanna', 'kinda'])
                   AS has_slang,
               contains(email, '!!') AS has_exclamations,
               len(regexp_extract_all(email, '\p{{Lu}}'))
                   / nullif(len(regexp_extract_all(email, '\p{{L}}')), 0) AS upper_share,
               list_has_any(closing, ['schedule', 'call', 'send', 'confirm', 'meet', 'book'])
                   AS has_action,
               list_has_any(closing, ['monday', 'tuesday', 'wednesday', 'thursday', 'friday',
                   'saturday', 'sunday', 'today', 'tomorrow', 'week', 'days']) AS has_time,
               CASE WHEN email NOT NULL THEN coalesce(array_to_string(
                   [w FOR w IN ['hate', 'idiot', 'scam', 'stupid'] IF w IN said], ','), '')
               END AS blocked_words
        FROM (
            SELECT *, list_distinct({_tokenize_sql("email")}) AS said,
                   list_distinct({_tokenize_sql("context")}) AS retrieved,
                   [t FOR t IN list_distinct({_tokenize_sql("user_instructions")}) IF length(t) >= 4]
                       AS asked,
                   list_distinct({_tokenize_sql("request")}) AS given,
                   {_tokenize_sql("right(email, 300)")} AS closing,
                   {_tokenize_sql(greeting)} AS greeted, {_tokenize_sql("contact_name")}[1] AS first_name
            FROM {cases})))"""


SCORED = f"""{TRACES},
retrievals AS (
    SELECT trace_id, coalesce(string_agg(array_to_string(
        [page ->> '$' FOR page IN json_extract(found, '$[*].page_content')
         IF json_type(page) = 'VARCHAR'], ' '), ' '), '') AS context
    FROM (SELECT trace_id, {strict_json("span.outputs")} AS found
          FROM (SELECT trace_id, unnest(spans) AS span FROM successes)
          WHERE span.span_type = 'RETRIEVER')
    WHERE json_type(found) = 'ARRAY' GROUP BY trace_id),
cases AS (
    SELECT *, array_to_string(map_values(inputs), ' ') AS request FROM successes
    LEFT JOIN retrievals USING (trace_id) LEFT JOIN crm_accounts USING (customer_name)),
scored AS {_score_cases_sql("cases")}"""

_SCORERS = (
    "groundedness",
    "follows_instructions",
    "concise_communication",
    "mentions_contact_name",
    "professional_tone",
    "includes_next_steps",
    "relevance",
    "safety",
)


def unpivot_verdicts_sql(*scorers: str) -> str:
    """Build SQL expressions that unpivot the verdict columns into `(scorer, passed)` rows."""
    return (
        f"unnest({list(scorers)}) AS scorer, unnest([{', '.join(scorers)}]) AS passed"
    )


def _select_scores_sql(columns: str) -> str:
    return f"WITH {SCORED} SELECT trace_id, {columns} AS passed FROM scored"


GROUNDEDNESS = _select_scores_sql("support AS score, groundedness")
INSTRUCTION_UPTAKE = _select_scores_sql("uptake AS score, follows_instructions")
CONCISENESS = _select_scores_sql("num_words, concise_communication")
GREETINGS = _select_scores_sql("first_name, mentions_contact_name")
TONE = _select_scores_sql("has_slang, has_exclamations, upper_share, professional_tone")
NEXT_STEPS = _select_scores_sql("has_action, has_time, includes_next_steps")
RELEVANCE = _select_scores_sql("overlap AS score, relevance")
BLOCKED_WORDS = _select_scores_sql("blocked_words, safety")

KEYWORD_VERDICTS = f"""WITH {TRACES}
SELECT trace_id, guideline,
       CASE WHEN email IS NULL THEN 'skipped' WHEN length(email) > 2000 THEN 'failed'
            ELSE 'judged' END AS outcome,
       if(outcome = 'judged', contains(lower(regexp_replace(email, '[^ -~]', ' ', 'g')), keyword),
          NULL) AS passed,
       CASE outcome WHEN 'failed' THEN 'RejectedRequest: the reply is too long to judge'
            WHEN 'judged'
                THEN printf('The reply %s ''%s''.', if(passed, 'contains', 'lacks'), keyword)
       END AS rationale
FROM (SELECT trace_id, email, unnest({list(_SCORERS[1:6])}) AS guideline,
             unnest(['writing', 'meeting', 'dear', 'regards', 'schedule']) AS keyword
      FROM successes)"""

_RECENT_RECORDS = records(f"(FROM successes WHERE {_RECENT_FILTER})")

RECENT_RECORDS = f"""WITH {TRACES}
SELECT source_trace_id, updated_ms, customer_name, user_instructions FROM {_RECENT_RECORDS}"""

MERGED_RECORDS = f"""WITH {TRACES}
SELECT source_trace_id, updated_ms, customer_name, user_instructions,
       CASE WHEN from_runs = 0 THEN 'inserted' WHEN run_id IS NULL THEN 'updated'
            ELSE 'kept' END AS outcome
FROM {records("successes")}"""

LATEST_RECORDS = f"""WITH {TRACES}
SELECT source_trace_id, updated_ms, customer_name, user_instructions, count(*) OVER () AS records
FROM {records("successes")} ORDER BY updated_ms DESC, source_trace_id DESC LIMIT 5"""


def _replay_evaluation_sql(max_tokens: int, records_sql: str = _RECENT_RECORDS) -> str:
    return f"""WITH {TRACES}, {NOTES},
    dataset AS (
        SELECT source_trace_id, customer_name, user_instructions,
               array_to_string(map_values(inputs), ' ') AS request,
               list_sort(map_entries(inputs)) AS record
        FROM {records_sql})
    SELECT source_trace_id, record, status, {unpivot_verdicts_sql(*_SCORERS)}
    FROM {_score_cases_sql(f"({render_template_emails_sql('dataset', max_tokens)})")}"""


_COMPARISON = """
SELECT scorer, count(*) FILTER (b.passed NOT NULL AND c.passed NOT NULL) AS paired,
       count(*) FILTER (b.passed < c.passed) AS improved,
       count(*) FILTER (b.passed > c.passed) AS regressed,
       count(b.passed) - paired AS baseline_only, count(c.passed) - paired AS candidate_only,
       avg(b.passed::INT) AS baseline_rate, avg(c.passed::INT) AS candidate_rate,
       candidate_rate - baseline_rate AS rate_change"""

REPLAYED_VERDICTS = f"SELECT * EXCLUDE (record) FROM ({_replay_evaluation_sql(2000)})"

TWO_WEEKS_COMPARED = f"""WITH
earlier AS ({_replay_evaluation_sql(2000, records("(FROM successes WHERE timestamp_ms < 1757289600000)"))}),
later AS ({_replay_evaluation_sql(50, records("(FROM successes WHERE timestamp_ms >= 1757289600000)"))}),
verdicts AS (
    SELECT 'earlier' AS run_id, scorer, status, passed, NULL::BOOLEAN AS before FROM earlier
    UNION ALL
    SELECT 'later', scorer, later.status, later.passed, earlier.passed
    FROM later LEFT JOIN earlier USING (record, scorer))
SELECT run_id, scorer, count(status) AS records, count(*) FILTER (status = 'ERROR') AS failed,
       count(passed) AS scored, count(*) FILTER (passed) AS passes, avg(passed::INT) AS pass_rate,
       if(run_id = 'later', count(passed = before), NULL) AS paired,
       if(run_id = 'later', count(*) FILTER (passed > before), NULL) AS improved,
       if(run_id = 'later', count(*) FILTER (passed < before), NULL) AS regressed
FROM (SELECT run_id, unnest({list(_SCORERS)}) AS scorer
      FROM (SELECT unnest(['earlier', 'later']) AS run_id))
LEFT JOIN verdicts USING (run_id, scorer) GROUP BY run_id, scorer"""

TOKEN_CAP_COMPARISON = f"""{_COMPARISON}
FROM ({_replay_evaluation_sql(2000)}) b JOIN ({_replay_evaluation_sql(50)}) c USING (source_trace_id, scorer) GROUP BY 1"""

SERVED_AND_EVALUATED = f"""WITH {SERVED},
found AS (FROM served WHERE status = 'OK' AND requested_ms > 1757893800000),
dataset AS (
    SELECT DISTINCT customer_name, user_instructions,
           concat_ws(' ', customer_name, user_instructions) AS request
    FROM found),
verdicts AS (SELECT {unpivot_verdicts_sql(*_SCORERS)} FROM {_score_cases_sql(f"({render_template_emails_sql('dataset')})")})
SELECT scorer, (SELECT count(*) FROM found) AS traces_found,
       (SELECT count(*) FROM dataset) AS records, count(passed) AS scored,
       count(*) FILTER (passed) AS passes, avg(passed::INT) AS pass_rate
FROM (SELECT unnest({list(_SCORERS)}) AS scorer) LEFT JOIN verdicts USING (scorer)
GROUP BY scorer"""

RANKED_RECENT_TRACES = f"""WITH {TRACES}
SELECT trace_id, row_number() OVER (ORDER BY timestamp_ms DESC, trace_id) AS rank, timestamp_ms,
       customer_name, email
FROM successes WHERE {_RECENT_FILTER}"""

TRACES_WITH_FEEDBACK = f"""WITH {TRACES}
SELECT trace_id, status, outputs['email'] AS email,
       len(coalesce(entries, []))::INT AS num_assessments, coalesce(entries, []) AS feedback
FROM logged LEFT JOIN (
    SELECT trace_id, list(struct_pack(assessment_id, scorer, assessor, passed, rationale, error)
                          ORDER BY assessment_id) AS entries
    FROM (SELECT DISTINCT * FROM assessments) GROUP BY trace_id) USING (trace_id)
WHERE run_id = 'run-baseline'"""


def _sum_tokens_sql(usage_field: str) -> str:
    value = f"reply -> '$.usage.{usage_field}'"
    return f"""coalesce(sum(TRY_CAST({value} AS BIGINT))
        FILTER (json_type({value}) IN ('BIGINT', 'UBIGINT')), 0)::BIGINT AS {usage_field}"""


TOKEN_USAGE = f"""WITH {TRACES}
SELECT day, if(json_type(request -> 'model') = 'VARCHAR', request ->> 'model', NULL) AS model,
       count(*) AS calls, {_sum_tokens_sql("input_tokens")}, {_sum_tokens_sql("output_tokens")},
       count(*) FILTER ((reply ->> 'finish_reason') = 'length') AS capped_calls
FROM (SELECT day, {strict_json("span.inputs")} AS request, {strict_json("span.outputs")} AS reply
      FROM (SELECT {DAY} AS day, unnest(spans) AS span FROM logged)
      WHERE span.span_type = 'CHAT_MODEL')
GROUP BY 1, 2"""

CALL_PATHS = f"""WITH RECURSIVE {TRACES},
nodes AS (
    SELECT trace_id, span.span_id, span.parent_id, coalesce(span.name, '') AS name
    FROM (SELECT trace_id, unnest(spans) AS span, generate_subscripts(spans, 1) AS nth FROM logged)
    WHERE span.span_id NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id, span.span_id ORDER BY nth) = 1),
placed AS (
    SELECT trace_id, span_id, 0 AS depth, name AS call_path FROM nodes WHERE parent_id IS NULL
    UNION ALL
    SELECT n.trace_id, n.span_id, depth + 1, call_path || '/' || name
    FROM placed p JOIN nodes n ON n.trace_id = p.trace_id AND n.parent_id = p.span_id)
SELECT trace_id, span_id, depth, call_path,
       (SELECT count(*) FROM nodes c
        WHERE c.trace_id = n.trace_id AND c.parent_id = n.span_id)::INT AS children
FROM nodes n LEFT JOIN placed USING (trace_id, span_id)"""

_NEWEST_FIRST = "ORDER BY created_ms DESC, assessment_id DESC"
LATEST_ASSESSMENTS = f"""standing AS (
    FROM assessments
    QUALIFY row_number() OVER (PARTITION BY trace_id, scorer, assessor {_NEWEST_FIRST}) = 1)"""
_LATEST_JUDGE_ASSESSMENTS = f"""deciding AS (
    FROM assessments WHERE assessor = 'judge' AND record_id NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, record_id, scorer {_NEWEST_FIRST}) = 1),
b AS (FROM deciding WHERE run_id = 'run-baseline'),
c AS (FROM deciding WHERE run_id = 'run-candidate')"""

RUN_METRICS = f"""WITH {LATEST_ASSESSMENTS}
SELECT run_id, scorer, count(*) AS assessed, count(passed) AS scored,
       count(*) FILTER (passed) AS passes, count(error) AS errors, avg(passed::INT) AS pass_rate
FROM standing WHERE assessor = 'judge' AND run_id NOT NULL GROUP BY run_id, scorer"""

RUN_COMPARISON = f"""WITH {_LATEST_JUDGE_ASSESSMENTS} {_COMPARISON}
FROM b FULL JOIN c USING (record_id, scorer) GROUP BY scorer"""

REGRESSIONS = f"""WITH {TRACES}, {_LATEST_JUDGE_ASSESSMENTS}
SELECT record_id, scorer, b.trace_id AS baseline_trace_id, c.trace_id AS candidate_trace_id,
       (SELECT outputs['email'] FROM logged WHERE trace_id = b.trace_id) AS baseline_email,
       (SELECT outputs['email'] FROM logged WHERE trace_id = c.trace_id) AS candidate_email,
       c.rationale
FROM b JOIN c USING (record_id, scorer) WHERE b.passed AND NOT c.passed"""

JUDGE_AGREEMENT = f"""WITH {LATEST_ASSESSMENTS}
SELECT * EXCLUDE (j, h),
       round((agreement - (j * h + (1 - j) * (1 - h)))
             / nullif(1 - (j * h + (1 - j) * (1 - h)), 0), 9) AS kappa
FROM (SELECT scorer, count(*) FILTER (a.passed AND b.passed) AS both_pass,
             count(*) FILTER (NOT a.passed AND NOT b.passed) AS both_fail,
             count(*) FILTER (a.passed > b.passed) AS judge_only_pass,
             count(*) FILTER (a.passed < b.passed) AS human_only_pass,
             (both_pass + both_fail) / count(*) AS agreement,
             avg(a.passed::INT) AS j, avg(b.passed::INT) AS h
      FROM standing a JOIN standing b USING (trace_id, scorer)
      WHERE a.assessor = 'judge' AND b.assessor = 'human'
        AND a.passed NOT NULL AND b.passed NOT NULL
      GROUP BY scorer)"""

QUALITY_BY_MANAGER = f"""WITH {TRACES}, {LATEST_ASSESSMENTS}
SELECT account_manager, scorer, count(DISTINCT customer_name) AS accounts, count(*) AS scored,
       count(*) FILTER (NOT passed) AS failures, avg(passed::INT) AS pass_rate
FROM standing JOIN logged USING (trace_id)
JOIN crm_accounts ON customer_name = inputs['customer_name']
WHERE assessor = 'judge' AND passed NOT NULL GROUP BY account_manager, scorer"""
