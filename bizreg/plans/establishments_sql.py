"""The results of the jobs in ``establishments`` as plain SQL."""

from __future__ import annotations

_DECLARED = """
WITH parts AS (
  SELECT company_id, branch_no, trim(unnest(string_split(activity_codes, ','))) AS part FROM secondary_activities WHERE snapshot = '2402'),
codes AS (
  SELECT company_id, branch_no, activity_code, true AS is_main FROM establishments WHERE snapshot = '2402'
  UNION ALL
  SELECT company_id, branch_no, nullif(TRY_CAST(part AS INT), 0), false FROM parts WHERE regexp_full_match(part, '[0-9]+')),
declared AS (
  SELECT company_id, branch_no, activity_code, bool_or(is_main) AS is_main FROM codes
  WHERE company_id IS NOT NULL AND branch_no IS NOT NULL AND activity_code IS NOT NULL GROUP BY ALL)
"""

ESTABLISHMENT_ACTIVITIES_SQL = _DECLARED + """
, names AS (SELECT activity_code, min(activity_name COLLATE "C") AS activity_name FROM activities GROUP BY activity_code)
SELECT company_id, branch_no, activity_code, is_main, activity_name FROM declared LEFT JOIN names USING (activity_code)
"""

RELATED_ACTIVITIES_SQL = _DECLARED + """
, single AS (SELECT activity_code, count(*) AS n FROM declared GROUP BY activity_code),
pairs AS (SELECT a.activity_code AS activity_a, b.activity_code AS activity_b, count(*) AS together
          FROM declared a JOIN declared b USING (company_id, branch_no) WHERE a.activity_code < b.activity_code GROUP BY ALL)
SELECT activity_a, activity_b, together,
       together::DOUBLE * (SELECT count(DISTINCT (company_id, branch_no)) FROM declared) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.activity_code = activity_a JOIN single b ON b.activity_code = activity_b
"""

ESTABLISHMENT_SURVIVAL_SQL = """
WITH dated AS (
  SELECT company_id, branch_no, status_code = 8 AS closed,
         CASE WHEN start_date >= 10000101 THEN year(try_strptime(start_date::VARCHAR, '%Y%m%d')) END AS opened_in,
         CASE WHEN status_code = 8 AND status_date >= 10000101 THEN year(try_strptime(status_date::VARCHAR, '%Y%m%d')) END AS closed_in
  FROM establishments WHERE snapshot = '2402' AND company_id IS NOT NULL AND branch_no IS NOT NULL),
lives AS (SELECT min(opened_in)::INT AS opening_year, min(closed_in) AS closing_year, coalesce(bool_or(closed), false) AS closed
          FROM dated GROUP BY company_id, branch_no),
spans AS (SELECT opening_year, closing_year, unnest(range(0, 2024 - opening_year))::INT AS years FROM lives
          WHERE opening_year <= 2023 AND (NOT closed OR closing_year IS NOT NULL))
SELECT opening_year, years, count(*) AS opened,
       count(*) FILTER (WHERE closing_year IS NULL OR closing_year > opening_year + years) AS surviving,
       surviving / opened AS survival_rate
FROM spans GROUP BY opening_year, years
"""

ESTABLISHMENT_VERSION_HISTORY_SQL = """
WITH months AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS place
                FROM (SELECT DISTINCT snapshot FROM establishments WHERE regexp_full_match(snapshot, '[0-9]{4}'))),
states AS (SELECT company_id, branch_no, snapshot, max(status_code) AS status_code, max(activity_code) AS activity_code,
                  max(municipality_code) AS municipality_code
           FROM establishments WHERE company_id IS NOT NULL AND branch_no IS NOT NULL GROUP BY ALL),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY company_id, branch_no, status_code, activity_code, municipality_code
                                              ORDER BY place) AS run FROM states JOIN months USING (snapshot))
SELECT company_id, branch_no, min(snapshot) AS valid_from, max(snapshot) AS valid_to,
       max(snapshot) = (SELECT max(snapshot) FROM months) AS is_current, status_code, activity_code, municipality_code
FROM runs GROUP BY company_id, branch_no, run, status_code, activity_code, municipality_code
"""
