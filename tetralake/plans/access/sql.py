"""DuckDB SQL equivalents of the access control queries."""

_POLICY_CTE = """policy(group_name, uf) AS (
    VALUES ('TEST_GROUP_A', 'A'), ('TEST_GROUP_B', 'B'), ('TEST_GROUP_C', 'C'))"""
_CODES_CTE = """codes AS (
    SELECT DISTINCT principal, uf FROM group_members JOIN group_grants USING (group_name)
    WHERE uf IS NOT NULL)"""
_TOTALS_CTE = """totals AS (
    SELECT uf, count(*) AS n, sum(amount) AS amount FROM regional_sales GROUP BY uf)"""
_FLAGS = """bool_or(group_name = 'TEST_GROUP_A') AS in_group_a,
    bool_or(group_name = 'TEST_GROUP_B') AS in_group_b,
    bool_or(group_name = 'TEST_GROUP_C') AS in_group_c"""
_SALE_DAY = """CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND sale_date >= '0001' THEN TRY_CAST(sale_date AS DATE) END"""
_ROUTES_CTE = """routes(principal, group_name, depth) USING KEY (principal, group_name) AS (
    SELECT DISTINCT principal, group_name, 1 FROM group_members
    UNION ALL
    SELECT DISTINCT r.principal, m.group_name, r.depth + 1
    FROM routes r JOIN group_members m ON m.principal = r.group_name
    ANTI JOIN recurring.routes k ON k.principal = r.principal AND k.group_name = m.group_name)"""

SALES_UNDER_GROUP_POLICY = f"""WITH {_POLICY_CTE}
SELECT * FROM regional_sales
WHERE uf IN (SELECT uf FROM group_members JOIN policy USING (group_name)
             WHERE principal = 'analyst@corp.example')"""

SALES_PER_CALLER = f"""WITH {_POLICY_CTE}
SELECT principal, regional_sales.* FROM regional_sales
JOIN (SELECT DISTINCT principal, uf FROM group_members JOIN policy USING (group_name)) USING (uf)
WHERE principal IN ('analyst@corp.example', 'auditor@corp.example', 'intern@corp.example',
                    'visitor@corp.example')"""

SALES_UNDER_GRANTS = f"""WITH {_CODES_CTE}
SELECT * FROM regional_sales
WHERE uf IN (SELECT uf FROM codes WHERE principal = 'analyst@corp.example')"""

MONTHLY_ROLLUP = f"""
SELECT uf, sale_month, count(*) AS num_sales, sum(amount)::BIGINT AS total_amount
FROM (SELECT DISTINCT *,
             CASE WHEN ({_SALE_DAY}) IS NULL THEN 'unknown' ELSE sale_date[:7] END AS sale_month
      FROM ({SALES_UNDER_GRANTS}))
GROUP BY ROLLUP (uf, sale_month)"""

VISIBLE_AT_EACH_STAGE = f"""WITH {_POLICY_CTE}, {_CODES_CTE},
reads AS (
    SELECT range::INT AS stage,
           unnest(['analyst', 'auditor', 'intern']) || '@corp.example' AS principal
    FROM range(1, 8)),
contents AS (
    SELECT unnest([1, 2]) AS stage, uf, count(*) AS n, sum(amount) AS amount
    FROM regional_sales GROUP BY uf
    UNION ALL
    SELECT unnest([3, 4, 5, 6, 7]), uf, count(*), sum(amount)
    FROM (SELECT DISTINCT * FROM regional_sales) GROUP BY uf),
allowed AS (
    SELECT unnest([2, 3, 4]) AS stage, principal, uf
    FROM group_members JOIN policy USING (group_name)
    UNION SELECT 4, 'intern@corp.example', 'C'
    UNION SELECT 5, 'intern@corp.example', uf FROM group_grants WHERE group_name = 'TEST_GROUP_C'
    UNION SELECT 5, principal, uf FROM codes),
seen AS (
    SELECT stage, principal, n, amount FROM reads JOIN contents USING (stage)
    WHERE stage IN (1, 6, 7)
    UNION ALL SELECT stage, principal, n, amount FROM allowed JOIN contents USING (stage, uf))
SELECT stage, principal, coalesce(sum(n), 0)::BIGINT AS visible_rows,
       sum(amount)::BIGINT AS total_amount
FROM reads LEFT JOIN seen USING (stage, principal) GROUP BY ALL"""

TYPED_SALES = (
    f"SELECT DISTINCT sale_id, uf, {_SALE_DAY} AS sale_day, amount FROM regional_sales"
)

MEMBERSHIP_FLAGS = f"""
SELECT principal, {_FLAGS}
FROM (FROM group_members UNION ALL SELECT 'visitor@corp.example', '') GROUP BY principal"""

EXPOSURE_BY_COMBINATION = f"""WITH {_TOTALS_CTE},
people AS (SELECT principal, {_FLAGS} FROM group_members GROUP BY principal),
combinations AS (SELECT range & 1 > 0 AS a, range & 2 > 0 AS b, range & 4 > 0 AS c FROM range(8))
SELECT a AS in_group_a, b AS in_group_b, c AS in_group_c,
       (SELECT count(*) FROM people p
        WHERE p.in_group_a = a AND p.in_group_b = b AND p.in_group_c = c) AS principals,
       coalesce(sum(n), 0)::BIGINT AS visible_rows, sum(amount)::BIGINT AS total_amount
FROM combinations LEFT JOIN totals ON (a AND uf = 'A') OR (b AND uf = 'B') OR (c AND uf = 'C')
GROUP BY a, b, c"""

DIRECT_EXPOSURE = f"""WITH {_CODES_CTE}, {_TOTALS_CTE}
SELECT principal, count(uf) AS granted_codes, coalesce(sum(n), 0)::BIGINT AS visible_rows,
       sum(amount)::BIGINT AS total_amount
FROM (SELECT DISTINCT principal FROM group_members)
LEFT JOIN codes USING (principal) LEFT JOIN totals USING (uf) GROUP BY principal"""

NESTED_EXPOSURE = f"""WITH RECURSIVE {_ROUTES_CTE}, {_TOTALS_CTE},
reached AS (
    SELECT principal, uf, min(depth) > 1 AS inherited
    FROM routes JOIN group_grants USING (group_name)
    WHERE uf IS NOT NULL AND (depth = 1 OR principal != group_name) GROUP BY ALL)
SELECT principal, count(uf) AS granted_codes, coalesce(sum(n), 0)::BIGINT AS visible_rows,
       coalesce(sum(n) FILTER (inherited), 0)::BIGINT AS inherited_rows
FROM (SELECT DISTINCT principal FROM group_members)
LEFT JOIN reached USING (principal) LEFT JOIN totals USING (uf) GROUP BY principal"""

ALL_MEMBERSHIPS = (
    f"WITH RECURSIVE {_ROUTES_CTE} SELECT * FROM routes WHERE principal != group_name"
)

ACCESS_ROUTES = """
SELECT principal, uf, string_agg(group_name, ',' ORDER BY group_name) AS via_groups,
       count(*)::INT AS num_groups
FROM (SELECT DISTINCT * FROM group_members JOIN group_grants USING (group_name))
WHERE uf IS NOT NULL GROUP BY principal, uf"""

ACCESS_COVERAGE = f"""WITH {_CODES_CTE}
SELECT *, CASE WHEN sales_rows = 0 THEN 'no_sales' WHEN granting_groups = 0 THEN 'not_granted'
               WHEN readers = 0 THEN 'no_readers' ELSE 'visible' END AS finding
FROM (SELECT uf,
        (SELECT count(*) FROM regional_sales s WHERE s.uf IS NOT DISTINCT FROM u.uf) AS sales_rows,
        (SELECT count(DISTINCT group_name) FROM group_grants g WHERE g.uf = u.uf)
            AS granting_groups,
        (SELECT count(*) FROM codes c WHERE c.uf = u.uf) AS readers
      FROM (SELECT uf FROM regional_sales UNION SELECT uf FROM group_grants WHERE uf NOT NULL) u)"""
