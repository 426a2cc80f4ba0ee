"""DuckDB batch queries for each streaming job's expected result once all input is processed."""

from tetralake.plans.documents.sql import REPLIES_CTES
from tetralake.plans.evaluation.sql import (
    DAY,
    SCORED,
    TRACES,
    records,
    unpivot_verdicts_sql,
)
from tetralake.plans.generation.sql import SERVED
from tetralake.plans.spatial.sql import POINTS_IN_ZONES

POINTS_PER_ZONE_AND_DAY = f"""
SELECT zone_id, {DAY} AS day, count(DISTINCT point_id) AS points
FROM ({POINTS_IN_ZONES})
JOIN (SELECT id, epoch_us(recorded_at) / 1000 AS timestamp_ms FROM geo_features) ON id = point_id
WHERE timestamp_ms NOT NULL GROUP BY ALL"""

CURRENT_FINANCIAL_ROWS = f"""WITH {REPLIES_CTES}
SELECT path, entry_index, reply_id, table_index, expenditures, profits, notes
FROM entries WHERE reply_id IN (SELECT reply_id FROM newest)"""

ANSWERED_REQUESTS = (
    f"WITH {SERVED} SELECT request_id, account_found, status, email FROM served"
)

HEALTH_WINDOWS = f"""WITH {TRACES}
SELECT window_start_ms, trace_name, count(*) AS num_traces,
       count(*) FILTER (status = 'ERROR') AS errors, errors / num_traces AS error_rate
FROM (SELECT (floor(timestamp_ms / 300000)::BIGINT - unnest([0, 1])) * 300000 AS window_start_ms,
             tags['trace.name'] AS trace_name, status
      FROM logged)
GROUP BY window_start_ms, trace_name"""

COUNTED_RECORDS = f"""WITH {TRACES}
SELECT source_trace_id, updated_ms, num_traces, customer_name, user_instructions
FROM {records("successes")}"""

DAILY_PASS_RATES = f"""WITH {SCORED}
SELECT day, model, scorer, count(passed) AS scored, count(*) FILTER (passed) AS passes,
       avg(passed::INT) AS pass_rate
FROM (SELECT {DAY} AS day, tags['app.model'] AS model,
             {unpivot_verdicts_sql("groundedness", "relevance", "safety", "professional_tone")}
      FROM scored WHERE run_id IS NULL)
GROUP BY day, model, scorer"""

TIMELY_FEEDBACK = f"""WITH {TRACES}
SELECT DISTINCT assessment_id, trace_id, scorer, passed, created_ms - timestamp_ms AS delay_ms,
       tags['app.model'] AS model
FROM assessments JOIN logged USING (trace_id)
WHERE assessor = 'human' AND created_ms - timestamp_ms BETWEEN 0 AND 3600000"""

TOTALS_PER_GROUP = """
SELECT group_name, count(sale_id) AS num_sales, sum(amount)::BIGINT AS total_amount
FROM (SELECT DISTINCT * FROM group_grants)
LEFT JOIN (SELECT DISTINCT * FROM regional_sales) USING (uf) GROUP BY group_name"""
