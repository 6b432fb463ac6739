"""Plain SQL statements of what the audit and profile jobs return, for
checking them (DuckDB over the registry tables registered as views)."""

from __future__ import annotations

from bizreg.functions.layouts import ESTABLISHMENT_COLUMNS
from bizreg.plans.build_sql import COMPANY_PARTNERS_SQL, REGISTRY_WIDE_SQL, TOP_ACTIVITIES_SQL, TOP_MUNICIPALITIES_SQL

_E16 = ", ".join(ESTABLISHMENT_COLUMNS)


def _valid_date(expr: str) -> str:
    return f"TRY_STRPTIME(CAST({expr} AS VARCHAR), '%Y%m%d') IS NOT NULL AND {expr} BETWEEN 10000101 AND 99991231"


AUDIT_OUTPUT_COUNTS_SQL = f"""
SELECT 'registry_wide' AS table_name, count(*) AS row_count FROM ({REGISTRY_WIDE_SQL}) a
UNION ALL SELECT 'company_partners', count(*) FROM ({COMPANY_PARTNERS_SQL}) b
UNION ALL SELECT 'top_municipalities', count(*) FROM ({TOP_MUNICIPALITIES_SQL}) c
UNION ALL SELECT 'top_activities', count(*) FROM ({TOP_ACTIVITIES_SQL}) d
"""

AUDIT_INPUT_COUNTS_SQL = f"""
SELECT 'establishments' AS entity, count(*) AS row_count FROM (SELECT DISTINCT {_E16} FROM establishments WHERE snapshot = '2402')
UNION ALL SELECT 'companies', count(*) FROM (SELECT DISTINCT company_id, legal_name, size_code, legal_nature_code FROM companies WHERE snapshot = '2402')
UNION ALL SELECT 'tax_regime', count(*) FROM (SELECT DISTINCT company_id, simples_flag, mei_flag FROM tax_regime WHERE snapshot = '2402')
UNION ALL SELECT 'partners', count(*) FROM (SELECT DISTINCT company_id, partner_name, partner_tax_id, qualification_code FROM partners WHERE snapshot = '2402')
UNION ALL SELECT 'municipalities', count(*) FROM (SELECT DISTINCT * FROM municipalities)
UNION ALL SELECT 'activities', count(*) FROM (SELECT DISTINCT * FROM activities)
UNION ALL SELECT 'legal_natures', count(*) FROM (SELECT DISTINCT * FROM legal_natures)
UNION ALL SELECT 'countries', count(*) FROM (SELECT DISTINCT * FROM countries)
UNION ALL SELECT 'qualifications', count(*) FROM (SELECT DISTINCT * FROM qualifications)
UNION ALL SELECT 'status_reasons', count(*) FROM (SELECT DISTINCT * FROM status_reasons)
"""


def _violations(table: str, keys: list[str], where: str = "") -> str:
    null_test = " OR ".join(f"{k} IS NULL" for k in keys)
    text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"""
SELECT '{table}' AS table_name, key_value, count(*) AS row_count FROM (
  SELECT CASE WHEN {null_test} THEN NULL ELSE {text} END AS key_value
  FROM (SELECT DISTINCT * FROM {table} {where}))
GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1"""


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    [
        _violations("establishments", ["company_id", "branch_no"], "WHERE snapshot = '2402'"),
        _violations("companies", ["company_id"], "WHERE snapshot = '2402'"),
        _violations("tax_regime", ["company_id"], "WHERE snapshot = '2402'"),
        _violations("municipalities", ["municipality_code"]),
        _violations("activities", ["activity_code"]),
        _violations("legal_natures", ["legal_nature_code"]),
        _violations("countries", ["country_code"]),
        _violations("qualifications", ["qualification_code"]),
        _violations("status_reasons", ["status_reason_code"]),
    ]
)

LOOKUP_LABEL_CONFLICTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM (
  SELECT 'municipalities' AS lookup, CAST(municipality_code AS INTEGER) AS code, municipality_name AS label FROM municipalities
  UNION ALL SELECT 'activities', CAST(activity_code AS INTEGER), activity_name FROM activities
  UNION ALL SELECT 'legal_natures', CAST(legal_nature_code AS INTEGER), legal_nature_name FROM legal_natures
  UNION ALL SELECT 'countries', CAST(country_code AS INTEGER), country_name FROM countries
  UNION ALL SELECT 'qualifications', CAST(qualification_code AS INTEGER), qualification_name FROM qualifications
  UNION ALL SELECT 'status_reasons', CAST(status_reason_code AS INTEGER), status_reason_name FROM status_reasons))
SELECT lookup, code, count(*) AS label_count, min(label COLLATE "C") AS first_label, max(label COLLATE "C") AS last_label
FROM l WHERE code IS NOT NULL GROUP BY lookup, code HAVING count(*) > 1
"""

ORPHAN_ESTABLISHMENTS_SQL = """
SELECT DISTINCT e.snapshot, e.company_id, e.branch_no FROM establishments e
WHERE e.snapshot IN ('2401', '2402') AND e.company_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.snapshot = e.snapshot AND c.company_id = e.company_id)
"""

LATE_SHARD_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, snapshot, count(*) AS rows,
  count(*) FILTER (WHERE regexp_full_match(snapshot, '[0-9]{{4}}')
    AND CAST(substr(snapshot, 3, 2) AS INTEGER) BETWEEN 1 AND 12
    AND landed_at >= make_timestamptz(2000 + CAST(substr(snapshot, 1, 2) AS INTEGER),
                                      CAST(substr(snapshot, 3, 2) AS INTEGER), 23, 0, 0, 0, 'UTC')) AS late_rows,
  max(landed_at) AS last_landed
FROM {t} GROUP BY snapshot"""
    for t in ("establishments", "companies", "partners", "tax_regime")
)

HEAD_OFFICE_CONSISTENCY_SQL = """
SELECT company_id, count(DISTINCT CASE WHEN head_office_flag = 1 THEN branch_no END) AS head_offices,
       count(DISTINCT branch_no) AS branches
FROM establishments WHERE snapshot = '2402' AND company_id IS NOT NULL AND branch_no IS NOT NULL
GROUP BY company_id HAVING count(DISTINCT CASE WHEN head_office_flag = 1 THEN branch_no END) <> 1
"""

ESTABLISHMENT_BRANCH_COUNTS_SQL = """
SELECT company_id, count(DISTINCT branch_no) AS establishment_count,
       count(DISTINCT CASE WHEN status_code = 2 THEN branch_no END) AS active_count
FROM establishments WHERE snapshot = '2402' AND company_id IS NOT NULL AND branch_no IS NOT NULL
GROUP BY company_id ORDER BY establishment_count DESC, company_id LIMIT 50
"""

OPENINGS_BY_MONTH_SQL = f"""
SELECT CASE WHEN {_valid_date('start_date')} THEN CAST(start_date // 100 AS INTEGER) END AS month, count(*) AS openings
FROM (SELECT DISTINCT company_id, branch_no, start_date FROM establishments
      WHERE snapshot = '2402' AND company_id IS NOT NULL AND branch_no IS NOT NULL)
GROUP BY 1
"""

CLOSURES_BY_MONTH_SQL = f"""
SELECT CASE WHEN {_valid_date('status_date')} THEN CAST(status_date // 100 AS INTEGER) END AS month, count(*) AS closures
FROM (SELECT DISTINCT company_id, branch_no, status_date FROM establishments
      WHERE snapshot = '2402' AND status_code = 8 AND company_id IS NOT NULL AND branch_no IS NOT NULL)
GROUP BY 1
"""

NET_OPENINGS_BY_MUNICIPALITY_SQL = f"""
WITH k AS (SELECT * FROM establishments WHERE snapshot = '2402' AND company_id IS NOT NULL AND branch_no IS NOT NULL),
o AS (SELECT municipality_code, CAST(start_date // 100 AS INTEGER) AS month, 1 AS o, 0 AS c
      FROM (SELECT DISTINCT company_id, branch_no, municipality_code, start_date FROM k)
      WHERE {_valid_date('start_date')}),
c AS (SELECT municipality_code, CAST(status_date // 100 AS INTEGER) AS month, 0 AS o, 1 AS c
      FROM (SELECT DISTINCT company_id, branch_no, municipality_code, status_date FROM k WHERE status_code = 8)
      WHERE {_valid_date('status_date')}),
n AS (SELECT CAST(municipality_code AS INTEGER) AS municipality_code, min(municipality_name COLLATE "C") AS municipality_name
      FROM municipalities WHERE municipality_code IS NOT NULL GROUP BY 1)
SELECT x.municipality_code, n.municipality_name, x.month, x.openings, x.closures, x.openings - x.closures AS net_openings
FROM (SELECT municipality_code, month, CAST(sum(o) AS BIGINT) AS openings, CAST(sum(c) AS BIGINT) AS closures
      FROM (SELECT * FROM o UNION ALL SELECT * FROM c) GROUP BY 1, 2) x
LEFT JOIN n ON n.municipality_code = x.municipality_code
"""

STATUS_PROFILE_SQL = """
WITH d(code, name) AS (VALUES (1, 'NULA'), (2, 'ATIVA'), (3, 'SUSPENSA'), (4, 'INAPTA'), (8, 'BAIXADA'))
SELECT s.status_code, d.name AS status_name, s.n AS establishment_count FROM (
  SELECT status_code, count(*) AS n FROM (SELECT DISTINCT status_code, company_id, branch_no FROM establishments
    WHERE snapshot = '2402' AND company_id IS NOT NULL AND branch_no IS NOT NULL) GROUP BY status_code) s
LEFT JOIN d ON d.code = s.status_code
"""

COMPANY_SIZE_PROFILE_SQL = """
WITH d(code, name) AS (VALUES (0, 'NÃO INFORMADO'), (1, 'MICRO EMPRESA'), (3, 'EMPRESA DE PEQUENO PORTE'), (5, 'DEMAIS'))
SELECT s.size_code, d.name AS size_name, s.n AS company_count FROM (
  SELECT size_code, count(*) AS n FROM (SELECT DISTINCT size_code, company_id FROM companies
    WHERE snapshot = '2402' AND company_id IS NOT NULL) GROUP BY size_code) s
LEFT JOIN d ON d.code = s.size_code
"""

POSTAL_CODE_QUALITY_SQL = """
SELECT state, CASE WHEN postal_code IS NULL OR postal_code = 0 THEN 'missing'
                   WHEN postal_code BETWEEN 1 AND 9999999 THEN 'short'
                   WHEN postal_code BETWEEN 10000000 AND 99999999 THEN 'ok' ELSE 'invalid' END AS quality,
       count(*) AS establishments
FROM (SELECT DISTINCT company_id, branch_no, postal_code, state FROM establishments WHERE snapshot = '2402')
GROUP BY 1, 2
"""

PHONE_NORMALIZATION_SQL = """
SELECT area_code_1, phone_1, kind, CASE WHEN kind <> 'invalid' THEN '+55' || area_code_1 || phone_1 END AS e164 FROM (
  SELECT area_code_1, phone_1,
    CASE WHEN area_code_1 BETWEEN 11 AND 99 AND phone_1 BETWEEN 900000000 AND 999999999 THEN 'mobile'
         WHEN area_code_1 BETWEEN 11 AND 99 AND phone_1 BETWEEN 20000000 AND 59999999 THEN 'landline'
         ELSE 'invalid' END AS kind
  FROM (SELECT DISTINCT area_code_1, phone_1 FROM establishments WHERE area_code_1 IS NOT NULL AND phone_1 IS NOT NULL))
"""

REGISTRY_NUMBER_CHECK_DIGITS_SQL = """
WITH ids AS (SELECT DISTINCT company_id, branch_no, check_digits FROM establishments
             WHERE company_id IS NOT NULL AND branch_no IS NOT NULL AND check_digits IS NOT NULL),
ok AS (SELECT *, company_id BETWEEN 0 AND 99999999 AND branch_no BETWEEN 0 AND 9999 AS fits,
              lpad(CAST(company_id AS VARCHAR), 8, '0') || lpad(CAST(branch_no AS VARCHAR), 4, '0') AS body FROM ids),
d AS (SELECT *, CASE WHEN fits THEN list_transform(range(1, 13), lambda i: CAST(substr(body, i, 1) AS INTEGER)) END AS ds FROM ok),
f AS (SELECT *, CASE WHEN fits THEN (
        ds[1]*5 + ds[2]*4 + ds[3]*3 + ds[4]*2 + ds[5]*9 + ds[6]*8 + ds[7]*7 + ds[8]*6 + ds[9]*5 + ds[10]*4 + ds[11]*3 + ds[12]*2) % 11 END AS r1 FROM d),
g AS (SELECT *, CASE WHEN r1 < 2 THEN 0 ELSE 11 - r1 END AS c1 FROM f),
h AS (SELECT *, CASE WHEN fits THEN (
        ds[1]*6 + ds[2]*5 + ds[3]*4 + ds[4]*3 + ds[5]*2 + ds[6]*9 + ds[7]*8 + ds[8]*7 + ds[9]*6 + ds[10]*5 + ds[11]*4 + ds[12]*3 + c1*2) % 11 END AS r2 FROM g),
x AS (SELECT *, CAST(c1 * 10 + CASE WHEN r2 < 2 THEN 0 ELSE 11 - r2 END AS SMALLINT) AS expected FROM h)
SELECT company_id, branch_no, check_digits,
  CASE WHEN fits AND check_digits BETWEEN 0 AND 99 THEN substr(body, 1, 2) || '.' || substr(body, 3, 3) || '.' || substr(body, 6, 3) || '/'
       || substr(body, 9, 4) || '-' || lpad(CAST(check_digits AS VARCHAR), 2, '0') END AS registry_number,
  expected AS expected_check_digits, coalesce(check_digits = expected, false) AS valid
FROM x
"""

SOURCE_SNAPSHOT_SELECT_SQL = """
SELECT 'establishments' AS entity, '2402' AS snapshot, count(*) AS row_count FROM establishments WHERE snapshot = '2402'
UNION ALL SELECT 'companies', '2402', count(*) FROM companies WHERE snapshot = '2402'
UNION ALL SELECT 'tax_regime', '2402', count(*) FROM tax_regime WHERE snapshot = '2402'
UNION ALL SELECT 'partners', '2402', count(*) FROM partners WHERE snapshot = '2402'
"""

SOURCE_PARQUET_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS view_name, CAST({w} AS INTEGER) AS column_count, count(*) AS row_count FROM {t}"
    for t, w in (
        ("establishments", 32),
        ("companies", 9),
        ("tax_regime", 9),
        ("municipalities", 2),
        ("activities", 2),
        ("legal_natures", 2),
        ("countries", 2),
        ("qualifications", 2),
        ("status_reasons", 2),
    )
)

BRANCH_OPENINGS_BY_COMPANY_SIZE_SQL = """
WITH o AS (SELECT DISTINCT company_id, branch_no, start_date FROM establishments
           WHERE snapshot = '2402' AND company_id IS NOT NULL AND branch_no IS NOT NULL),
s AS (SELECT DISTINCT company_id, size_code FROM companies WHERE snapshot = '2402')
SELECT CASE WHEN length(start_date::VARCHAR) = 8 AND try_strptime(start_date::VARCHAR, '%Y%m%d') IS NOT NULL
            THEN (start_date // 100)::INT END AS month,
       size_code, CASE size_code WHEN 0 THEN 'NÃO INFORMADO' WHEN 1 THEN 'MICRO EMPRESA'
                                 WHEN 3 THEN 'EMPRESA DE PEQUENO PORTE' WHEN 5 THEN 'DEMAIS' END AS size_name,
       count(*) AS openings
FROM o LEFT JOIN s USING (company_id) GROUP BY ALL
"""


def _drift(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name,
       sum(b) FILTER (WHERE value IS NOT NULL) / sum(b) AS filled_before,
       sum(a) FILTER (WHERE value IS NOT NULL) / sum(a) AS filled_after,
       sum(abs(b / all_b - a / all_a)) / 2 AS shift
FROM (SELECT *, sum(b) OVER (PARTITION BY column_name) AS all_b, sum(a) OVER (PARTITION BY column_name) AS all_a
      FROM (SELECT column_name, value, count(*) FILTER (WHERE snapshot = '2401') AS b, count(*) FILTER (WHERE snapshot = '2402') AS a
            FROM (FROM (SELECT snapshot, COLUMNS(* EXCLUDE (snapshot))::VARCHAR
                           FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM {table} WHERE snapshot IN ('2401', '2402')))
                  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot)))))
            GROUP BY ALL))
GROUP BY column_name
"""


SNAPSHOT_DRIFT_SQL = " UNION ALL ".join(_drift(t) for t in ("establishments", "companies", "partners", "tax_regime"))
