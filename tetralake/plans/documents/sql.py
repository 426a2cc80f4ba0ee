"""DuckDB SQL for the OCR, model reply and summary results. SQL cannot read the PDFs."""

WHITESPACE_CHARS = "e' \\t\\n\\f\\r' || chr(11)"
WORD_PATTERN = r"'[^ \t\n\v\f\r]+'"


def strict_json(text: str) -> str:
    """Return SQL that parses `text` as strict JSON, yielding null if it is invalid.

    DuckDB's cast alone would accept NaN and trailing commas.
    """
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""CASE WHEN NOT regexp_matches({masked_text}, '(?i)nan|inf|,\s*[\]}}]')
        THEN TRY_CAST({text} AS JSON) END"""


def _json_number(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST({value} AS DOUBLE) END"""


_CELLS_CTES = r"""
elements AS (SELECT DISTINCT * FROM ocr_elements),
boxes AS (
    SELECT * FROM elements
    WHERE kind = 'cell' AND block_index NOT NULL AND row_index NOT NULL AND col_index NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY path, page, block_index, row_index, col_index ORDER BY element_id) = 1),
words AS (
    SELECT w.*, (SELECT min(b.element_id) FROM boxes b
                 WHERE b.path = w.path AND b.page = w.page AND NOT (isnan(b.x1) OR isnan(b.y1))
                   AND b.x0 <= (w.x0 + w.x1) / 2 AND (w.x0 + w.x1) / 2 < b.x1
                   AND b.y0 <= (w.y0 + w.y1) / 2 AND (w.y0 + w.y1) / 2 < b.y1) AS cell_id
    FROM elements w WHERE kind = 'word' AND text != ''),
cells AS (
    SELECT path, page, block_index, row_index, col_index,
           (dense_rank() OVER (PARTITION BY path ORDER BY page, block_index) - 1)::INT
               AS table_index,
           coalesce((SELECT string_agg(w.text, ' ' ORDER BY w.x0, w.element_id) FROM words w
                     WHERE w.cell_id = b.element_id), '') AS text
    FROM boxes b),
grid AS (
    SELECT path, table_index, r.page, r.block_index, coalesce(text, '') AS text,
           dense_rank() OVER (PARTITION BY path, table_index ORDER BY row_index) AS nth_row,
           dense_rank() OVER (PARTITION BY path, table_index ORDER BY col_index) AS nth_col
    FROM (SELECT DISTINCT path, table_index, page, block_index, row_index FROM cells) r
    JOIN (SELECT DISTINCT path, table_index, col_index FROM cells) USING (path, table_index)
    LEFT JOIN cells USING (path, table_index, row_index, col_index)),
rendered AS (
    SELECT path, table_index, page, block_index, string_agg(line, chr(10) ORDER BY nth_row) AS text
    FROM (SELECT path, table_index, page, block_index, nth_row,
                 '| ' || string_agg(regexp_replace(replace(text, '|', '\|'), '[\r\n]', ' ', 'g'),
                                    ' | ' ORDER BY nth_col) || ' |'
                 || if(nth_row = 1, chr(10) || '| ' || string_agg('---', ' | ') || ' |', '') AS line
          FROM grid GROUP BY path, table_index, page, block_index, nth_row)
    GROUP BY ALL),
paths AS (SELECT DISTINCT path FROM ocr_elements)"""

REPLIES_CTES = f"""
bodies AS (
    SELECT *, CASE WHEN bare LIKE '```json%```' THEN trim(bare[8:-4], {WHITESPACE_CHARS})
                   WHEN bare LIKE '```%```' THEN trim(bare[4:-4], {WHITESPACE_CHARS}) ELSE bare END AS body
    FROM (SELECT DISTINCT *, trim(coalesce(asset_financials, ''), {WHITESPACE_CHARS}) AS bare
          FROM extraction_replies)),
objects AS (
    SELECT *, CASE WHEN json_type(whole -> 'result') = 'OBJECT' THEN whole -> 'result'
                   WHEN json_type(whole) = 'OBJECT' THEN whole END AS answer
    FROM (SELECT *, {strict_json("body")} AS whole FROM bodies)),
replies AS (
    SELECT *, CASE WHEN body = '' THEN 'empty' WHEN answer IS NULL THEN 'malformed'
                   WHEN total_expenditures NOT NULL AND total_profits NOT NULL
                        AND summary NOT NULL THEN 'ok' ELSE 'incomplete' END AS status
    FROM (SELECT *, {_json_number("answer -> 'total_expenditures'")} AS total_expenditures,
                 {_json_number("answer -> 'total_profits'")} AS total_profits,
                 CASE WHEN json_type(answer -> 'table_summary') = 'ARRAY'
                      THEN json_extract(answer, '$.table_summary[*]') END AS summary
          FROM objects)),
entries AS (
    SELECT reply_id, (nth - 1)::INT AS entry_index, path,
           CASE WHEN json_type(entry -> 'table_index') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(entry -> 'table_index' AS INT) END AS table_index,
           {_json_number("entry -> 'expenditures'")} AS expenditures,
           {_json_number("entry -> 'profits'")} AS profits,
           CASE WHEN json_type(entry -> 'notes') = 'VARCHAR' THEN entry ->> 'notes' END AS notes
    FROM (SELECT reply_id, path, unnest(summary) AS entry, generate_subscripts(summary, 1) AS nth
          FROM replies)),
newest AS (
    SELECT *, min(replied_ms) OVER (PARTITION BY path) AS first_ms FROM replies WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY replied_ms DESC, reply_id DESC) = 1)"""

SCANNED_CELLS = f"""WITH {_CELLS_CTES}
SELECT path, table_index, row_index, col_index, page, text FROM cells"""

TABLES_MARKDOWN = f"""WITH {_CELLS_CTES}
SELECT path, count(text)::INT AS num_tables,
       coalesce(string_agg('Table ' || table_index || ':' || chr(10) || text, chr(10)
                           ORDER BY table_index), '') AS tables_markdown
FROM paths LEFT JOIN rendered USING (path) GROUP BY path"""

FULL_MARKDOWN = f"""WITH {_CELLS_CTES},
blocks AS (
    SELECT path, page, block_index, 0 AS is_table, element_id,
           CASE kind WHEN 'list_item' THEN '- ' WHEN 'paragraph' THEN ''
                ELSE repeat('#', greatest(1, least(6, coalesce(heading_level, 2)))) || ' ' END
           || array_to_string(regexp_extract_all(text, {WORD_PATTERN}), ' ') AS text
    FROM elements
    WHERE kind IN ('heading', 'paragraph', 'list_item') AND regexp_matches(text, {WORD_PATTERN})
    UNION ALL SELECT path, page, block_index, 1, 0, text FROM rendered)
SELECT path, count(text)::INT AS num_blocks,
       coalesce(string_agg(text, repeat(chr(10), 2)
                           ORDER BY page, block_index NULLS LAST, is_table, element_id), '')
           AS full_markdown
FROM paths LEFT JOIN blocks USING (path) GROUP BY path"""

_STEM = r"regexp_replace(string_split(path, '/')[-1], '(?s)^(.+)\.[^.]*$', '\1')"

SCAN_QUALITY = f"""WITH {_CELLS_CTES}
SELECT path, {_STEM} AS document,
       num_pages, blank_pages, coalesce(num_tables, 0) AS num_tables,
       coalesce(empty_cells, 0) AS empty_cells, coalesce(num_words, 0) AS num_words,
       coalesce(unmatched_words, 0) AS unmatched_words, mean_confidence
FROM (SELECT path, count(DISTINCT page) AS num_pages,
             num_pages - count(DISTINCT page) FILTER (kind != 'page') AS blank_pages
      FROM elements GROUP BY path)
LEFT JOIN (SELECT path, count(DISTINCT table_index) AS num_tables,
                  count(*) FILTER (text = '') AS empty_cells FROM cells GROUP BY path) USING (path)
LEFT JOIN (SELECT path, count(*) AS num_words, count(*) - count(cell_id) AS unmatched_words,
                  avg(confidence) FILTER (confidence BETWEEN 0 AND 1) AS mean_confidence
           FROM words GROUP BY path) USING (path)"""

LEAD_SUMMARIES = f"""
SELECT doc_id, length(e'Summarize the following document content:\\n\\n' || text) AS prompt_chars,
       CASE WHEN text NOT NULL
            THEN coalesce(array_to_string(regexp_extract_all(text, {WORD_PATTERN})[:40], ' '), '')
       END AS ai_summary
FROM documents"""

CHUNKED_SUMMARIES = f"""WITH RECURSIVE passes(doc_id, rounds, model_calls, words, done) AS (
    SELECT doc_id, 0, 0, regexp_extract_all(text, {WORD_PATTERN}), regexp_matches(text, {WORD_PATTERN}) IS NOT TRUE
    FROM documents
    UNION ALL
    SELECT doc_id, rounds + 1, model_calls + ceil(len(words) / 512)::INT,
           [word FOR word, nth IN words IF (nth - 1) % 512 % 10 = 0], len(words) <= 512
    FROM passes WHERE NOT done)
SELECT doc_id, rounds, model_calls, if(rounds > 0, array_to_string(words, ' '), NULL) AS ai_summary
FROM passes WHERE done"""

REPLY_STATUSES = f"""WITH {REPLIES_CTES}
SELECT reply_id, path, status, total_expenditures, total_profits, len(summary)::INT AS num_entries
FROM replies"""

REPLY_ENTRIES = f"WITH {REPLIES_CTES} FROM entries"

CURRENT_TOTALS = f"""WITH {REPLIES_CTES}
SELECT path, reply_id, model, replied_ms, first_ms, total_expenditures, total_profits FROM newest"""

RECONCILED_TOTALS = f"""WITH {REPLIES_CTES}
SELECT path, reply_id, total_expenditures, total_profits,
       round(spent, 2)::DOUBLE AS summed_expenditures, round(earned, 2)::DOUBLE AS summed_profits,
       round(total_expenditures::TEXT::DECIMAL(38, 12) - spent, 2)::DOUBLE AS expenditure_gap,
       round(total_profits::TEXT::DECIMAL(38, 12) - earned, 2)::DOUBLE AS profit_gap
FROM (SELECT path, reply_id, total_expenditures, total_profits,
             coalesce(sum(expenditures::TEXT::DECIMAL(38, 12)), 0) AS spent,
             coalesce(sum(profits::TEXT::DECIMAL(38, 12)), 0) AS earned
      FROM newest LEFT JOIN entries USING (path, reply_id) GROUP BY ALL)"""

QUALITY_BY_MODEL = f"""WITH {REPLIES_CTES}
SELECT model, count(*) AS replies, count(*) FILTER (status = 'ok') AS ok_replies,
       count(*) FILTER (status = 'incomplete') AS incomplete_replies,
       count(*) FILTER (status = 'malformed') AS malformed_replies,
       count(*) FILTER (status = 'empty') AS empty_replies, ok_replies / count(*) AS ok_rate,
       count(DISTINCT path) AS num_documents,
       num_documents - count(DISTINCT path) FILTER (status = 'ok') AS unanswered_documents
FROM replies GROUP BY model"""


def _scanned_sum(header: str) -> str:
    return rf"""(
        SELECT sum(TRY_CAST(replace(c.text, ',', '') AS DECIMAL(38, 12)))::DOUBLE FROM tidy c
        WHERE c.path = t.path AND c.table_index = t.table_index AND c.nth_row > 1
          AND regexp_full_match(replace(c.text, ',', ''), '-?[0-9]+(\.[0-9]+)?')
          AND c.row_title != 'total' AND c.nth_col = (
              SELECT min(nth_col) FROM tidy h WHERE h.path = t.path
                AND h.table_index = t.table_index AND h.nth_row = 1 AND h.text = '{header}'))"""


_CLEANED_CELLS_CTE = f"""tidy AS (
    SELECT *,
           first(text) OVER (PARTITION BY path, table_index, nth_row ORDER BY nth_col) AS row_title
    FROM (SELECT * REPLACE (lower(trim(text, {WHITESPACE_CHARS})) AS text) FROM grid))"""

SCANNED_FINANCIAL_ROWS = rf"""WITH {_CELLS_CTES}, {_CLEANED_CELLS_CTE}
SELECT path, {_STEM} AS document, table_index,
       {_scanned_sum("expenditures")} AS expenditures, {_scanned_sum("profits")} AS profits,
       regexp_replace(trim(text, {WHITESPACE_CHARS}), '[\r\n]', ' ', 'g') AS notes,
       array_to_string(regexp_extract_all(full_markdown, {WORD_PATTERN})[:40], ' ') AS ai_summary
FROM grid t JOIN ({FULL_MARKDOWN}) USING (path) WHERE nth_row = 1 AND nth_col = 1"""

REPLIES_AGAINST_SCANS = f"""WITH {_CELLS_CTES}, {REPLIES_CTES}, {_CLEANED_CELLS_CTE},
scanned AS (
    SELECT path, table_index, {_scanned_sum("expenditures")} AS expenditures,
           {_scanned_sum("profits")} AS profits
    FROM rendered t WHERE path IN (SELECT path FROM newest)),
stated AS (
    SELECT * FROM entries
    WHERE table_index NOT NULL AND path IN (FROM paths)
      AND reply_id IN (SELECT reply_id FROM newest)
    QUALIFY row_number() OVER (PARTITION BY path, table_index ORDER BY entry_index) = 1)
SELECT path, table_index, s.expenditures AS scan_expenditures, s.profits AS scan_profits,
       r.expenditures AS reply_expenditures, r.profits AS reply_profits,
       CASE WHEN r.path IS NULL THEN 'missed' WHEN s.path IS NULL THEN 'invented'
            WHEN coalesce(abs(s.expenditures - r.expenditures) < 0.005,
                          s.expenditures IS NULL AND r.expenditures IS NULL)
             AND coalesce(abs(s.profits - r.profits) < 0.005,
                          s.profits IS NULL AND r.profits IS NULL) THEN 'match'
            ELSE 'differs' END AS verdict
FROM scanned s FULL JOIN stated r USING (path, table_index)"""
