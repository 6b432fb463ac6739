"""Plain SQL statements of what the history jobs return, for checking them
(DuckDB over the registry tables registered as views)."""

from __future__ import annotations

from bizreg.plans.build_sql import REGISTRY_WIDE_SQL

SNAPSHOT_DIFF_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM establishments
           WHERE company_id IS NOT NULL AND branch_no IS NOT NULL AND snapshot IN ('2401', '2402')),
b AS (SELECT * EXCLUDE (snapshot) FROM r WHERE snapshot = '2401'),
a AS (SELECT * EXCLUDE (snapshot) FROM r WHERE snapshot = '2402'),
kb AS (SELECT company_id, branch_no, count(*) AS n, max(status_code) AS s FROM b GROUP BY company_id, branch_no),
ka AS (SELECT company_id, branch_no, count(*) AS n, max(status_code) AS s FROM a GROUP BY company_id, branch_no),
kc AS (SELECT company_id, branch_no, count(*) AS n FROM (SELECT * FROM b INTERSECT SELECT * FROM a) GROUP BY company_id, branch_no),
k AS (SELECT coalesce(kb.company_id, ka.company_id) AS company_id, coalesce(kb.branch_no, ka.branch_no) AS branch_no,
             coalesce(kb.n, 0) AS nb, coalesce(ka.n, 0) AS na, kb.s AS status_before, ka.s AS status_after
      FROM kb FULL JOIN ka ON kb.company_id = ka.company_id AND kb.branch_no = ka.branch_no)
SELECT k.company_id, k.branch_no,
  CASE WHEN nb = 0 THEN 'added' WHEN na = 0 THEN 'removed' ELSE 'changed' END AS change,
  status_before, status_after
FROM k LEFT JOIN kc ON kc.company_id = k.company_id AND kc.branch_no = k.branch_no
WHERE nb = 0 OR na = 0 OR coalesce(kc.n, 0) <> nb OR coalesce(kc.n, 0) <> na
"""

NEW_COMPANIES_SINCE_SQL = """
SELECT c.company_id, c.legal_name, coalesce(e.n, 0) AS establishment_count FROM (
  SELECT company_id, min(legal_name COLLATE "C") AS legal_name FROM companies
  WHERE snapshot = '2402' AND company_id IS NOT NULL GROUP BY company_id) c
LEFT JOIN (SELECT company_id, count(DISTINCT branch_no) AS n FROM establishments WHERE snapshot = '2402' GROUP BY company_id) e
  ON e.company_id = c.company_id
WHERE c.company_id NOT IN (SELECT company_id FROM companies WHERE snapshot = '2401' AND company_id IS NOT NULL)
"""


def _covers(flag: str, start: str, end: str, on_date: int) -> str:
    return f"""(upper(regexp_replace({flag}, '^\\s+|\\s+$', '', 'g')) = 'S'
      AND regexp_full_match({start}, '[0-9]{{8}}') AND TRY_STRPTIME({start}, '%Y%m%d') IS NOT NULL
      AND TRY_CAST({start} AS INTEGER) <= {on_date}
      AND ({end} IS NULL OR {end} = '00000000'
           OR (regexp_full_match({end}, '[0-9]{{8}}') AND TRY_CAST({end} AS INTEGER) > {on_date})))"""


SIMPLES_MEMBERS_ON_DATE_SQL = f"""
SELECT company_id, min(CASE WHEN cs THEN CAST(simples_start_date AS INTEGER) END) AS simples_since,
       bool_or(coalesce(cm, false)) AS mei_on_date
FROM (SELECT CASE WHEN regexp_full_match(trim(company_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(company_id) AS BIGINT) END AS company_id,
             simples_start_date,
             coalesce({_covers('simples_flag', 'simples_start_date', 'simples_end_date', 20240131)}, false) AS cs,
             {_covers('mei_flag', 'mei_start_date', 'mei_end_date', 20240131)} AS cm
      FROM tax_regime WHERE snapshot = '2402')
WHERE company_id IS NOT NULL
GROUP BY company_id HAVING min(CASE WHEN cs THEN CAST(simples_start_date AS INTEGER) END) IS NOT NULL
"""

REGISTRY_CURRENT_STATE_MERGE_SQL = """
WITH r AS (SELECT company_id, branch_no, snapshot, landed_at, status_code, municipality_code, email FROM establishments
           WHERE snapshot IN ('2401', '2402') AND company_id IS NOT NULL AND branch_no IS NOT NULL),
top AS (SELECT company_id, branch_no, max(snapshot) AS snapshot, bool_or(snapshot = '2402') AS in_current
        FROM r GROUP BY company_id, branch_no),
top2 AS (SELECT t.company_id, t.branch_no, t.snapshot, t.in_current, max(r.landed_at) AS landed_at
         FROM top t JOIN r USING (company_id, branch_no, snapshot) GROUP BY ALL)
SELECT t.company_id, t.branch_no, t.snapshot, t.landed_at, max(r.status_code) AS status_code,
       max(r.municipality_code) AS municipality_code, max(r.email COLLATE "C") AS email, t.in_current
FROM top2 t JOIN r USING (company_id, branch_no, snapshot, landed_at)
GROUP BY t.company_id, t.branch_no, t.snapshot, t.landed_at, t.in_current
"""

REGISTRY_WIDE_INCREMENTAL_SQL = REGISTRY_WIDE_SQL


def _changes(table: str, keys: list[str], columns: list[str]) -> str:
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    values = ", ".join(
        f"max({c}) FILTER (WHERE snapshot = '2401') AS {c}_before, max({c}) FILTER (WHERE snapshot = '2402') AS {c}_after"
        for c in columns
    )
    differs = " OR ".join(f"{c}_before IS DISTINCT FROM {c}_after" for c in columns)
    return f"""
SELECT * EXCLUDE (b, a) FROM (
  SELECT {key_list}, {values}, bool_or(snapshot = '2401') AS b, bool_or(snapshot = '2402') AS a
  FROM {table} WHERE snapshot IN ('2401', '2402') AND {not_null} GROUP BY {key_list})
WHERE b AND a AND ({differs})
"""


DORMANT_COMPANIES_SQL = """
WITH b AS (SELECT company_id, branch_no, bool_or(coalesce(status_code = 8, false)) AS closed
           FROM establishments WHERE snapshot = '2402' AND company_id IS NOT NULL AND branch_no IS NOT NULL
           GROUP BY company_id, branch_no),
c AS (SELECT company_id, count(*) AS establishments, count(*) FILTER (WHERE closed) AS closed FROM b GROUP BY company_id),
n AS (SELECT company_id, min(legal_name COLLATE "C") AS legal_name FROM companies
      WHERE snapshot = '2402' AND company_id IS NOT NULL GROUP BY company_id)
SELECT c.company_id, n.legal_name, c.establishments FROM c JOIN n USING (company_id) WHERE c.establishments = c.closed
"""

MEI_TRANSITIONS_SQL = """
WITH r AS (SELECT CASE WHEN regexp_full_match(trim(company_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(company_id) AS BIGINT) END AS company_id,
                  snapshot, coalesce(upper(regexp_replace(mei_flag, '^\\s+|\\s+$', '', 'g')) = 'S', false) AS mei
           FROM tax_regime WHERE snapshot IN ('2401', '2402')),
p AS (SELECT company_id, bool_or(mei) FILTER (WHERE snapshot = '2401') AS b, bool_or(mei) FILTER (WHERE snapshot = '2402') AS a
      FROM r WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT company_id, CASE WHEN a AND NOT b THEN 'entered' ELSE 'left' END AS change FROM p WHERE a <> b
"""

SIMPLES_EXCLUSIONS_SQL = """
WITH r AS (SELECT CASE WHEN regexp_full_match(trim(company_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(company_id) AS BIGINT) END AS company_id,
                  snapshot, coalesce(upper(regexp_replace(simples_flag, '^\\s+|\\s+$', '', 'g')) = 'S', false) AS enrolled,
                  CASE WHEN regexp_full_match(simples_end_date, '[0-9]{8}') AND try_strptime(simples_end_date, '%Y%m%d') IS NOT NULL
                       THEN simples_end_date::INT END AS ended
           FROM tax_regime WHERE snapshot IN ('2401', '2402')),
p AS (SELECT company_id, bool_or(enrolled) FILTER (WHERE snapshot = '2401') AS b, bool_or(enrolled) FILTER (WHERE snapshot = '2402') AS a,
             max(ended) FILTER (WHERE snapshot = '2402') AS ended_on
      FROM r WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT company_id, ended_on FROM p WHERE b AND NOT a
"""

ESTABLISHMENT_MOVES_SQL = _changes("establishments", ["company_id", "branch_no"], ["municipality_code", "postal_code"])
COMPANY_PROFILE_CHANGES_SQL = _changes("companies", ["company_id"], ["size_code", "legal_nature_code", "share_capital"])

REGISTRY_AS_KNOWN_SQL = """
WITH r AS (SELECT DISTINCT company_id, branch_no, snapshot, landed_at, status_code, activity_code, municipality_code
           FROM establishments
           WHERE company_id IS NOT NULL AND branch_no IS NOT NULL AND regexp_full_match(snapshot, '[0-9]{4}')),
t AS (SELECT DISTINCT company_id, branch_no, landed_at AS moment FROM r),
top AS (SELECT t.company_id, t.branch_no, t.moment, max(r.snapshot) AS snapshot
        FROM t JOIN r USING (company_id, branch_no) WHERE r.landed_at <= t.moment GROUP BY ALL),
s AS (SELECT top.company_id, top.branch_no, top.moment, max(r.status_code) AS status_code,
             max(r.activity_code) AS activity_code, max(r.municipality_code) AS municipality_code
      FROM top JOIN r USING (company_id, branch_no, snapshot) WHERE r.landed_at <= top.moment GROUP BY ALL),
c AS (SELECT *, lag(moment) OVER w IS NULL OR status_code IS DISTINCT FROM lag(status_code) OVER w
                OR activity_code IS DISTINCT FROM lag(activity_code) OVER w
                OR municipality_code IS DISTINCT FROM lag(municipality_code) OVER w AS changed
      FROM s WINDOW w AS (PARTITION BY company_id, branch_no ORDER BY moment))
SELECT company_id, branch_no, moment AS known_from,
       lead(moment) OVER (PARTITION BY company_id, branch_no ORDER BY moment) AS known_until,
       status_code, activity_code, municipality_code
FROM c WHERE changed
"""
