"""Plain SQL statements of what the build jobs return, for checking them.

Each constant is standard SQL (run by DuckDB in the tests) over the registry
tables registered as views under their own names.  They state the results
independently of the Spark plans in ``build.py``.
"""

from __future__ import annotations

from bizreg.functions.layouts import ALLOWED_LEGAL_NATURES, ESTABLISHMENT_COLUMNS, MAILING_COLUMNS

_E16 = ", ".join(ESTABLISHMENT_COLUMNS)
_ALLOWED = ", ".join(str(c) for c in ALLOWED_LEGAL_NATURES)
_E16_QUALIFIED = ", ".join(f"e.{c}" for c in ESTABLISHMENT_COLUMNS)


def _coerce(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({expr}) AS BIGINT) END"
    )


REGISTRY_WIDE_SQL = f"""
WITH e AS (SELECT DISTINCT {_E16} FROM establishments WHERE snapshot = '2402'),
c AS (SELECT DISTINCT company_id, legal_name, size_code, legal_nature_code
      FROM companies WHERE snapshot = '2402'),
t AS (SELECT {_coerce('company_id')} AS company_id, simples_flag, mei_flag
      FROM (SELECT DISTINCT company_id, simples_flag, mei_flag FROM tax_regime WHERE snapshot = '2402')),
n AS (SELECT DISTINCT legal_nature_code, legal_nature_name FROM legal_natures),
m AS (SELECT DISTINCT municipality_code, municipality_name FROM municipalities),
a AS (SELECT DISTINCT activity_code, activity_name FROM activities)
SELECT {_E16_QUALIFIED}, c.legal_name, c.size_code, c.legal_nature_code,
       coalesce(t.simples_flag, 'N') AS simples_flag, coalesce(t.mei_flag, 'N') AS mei_flag,
       m.municipality_name, a.activity_name
FROM e
JOIN c ON c.company_id = e.company_id
JOIN n ON CAST(n.legal_nature_code AS INTEGER) = c.legal_nature_code
LEFT JOIN t ON t.company_id = e.company_id
LEFT JOIN m ON CAST(m.municipality_code AS INTEGER) = e.municipality_code
LEFT JOIN a ON a.activity_code = e.activity_code
WHERE n.legal_nature_code IN ({_ALLOWED})
"""

ACTIVE_WITH_EMAIL_SQL = f"SELECT * FROM ({REGISTRY_WIDE_SQL}) w WHERE email IS NOT NULL AND status_code = 2"

MAILING_LIST_SQL = f"""
SELECT {", ".join("lower(email) AS email" if c == "email" else c for c in MAILING_COLUMNS)}
FROM ({REGISTRY_WIDE_SQL}) w
WHERE email IS NOT NULL AND status_code = 2
"""

COUNT_BY_MUNICIPALITY_SQL = f"""
SELECT municipality_name, count(municipality_name) AS establishment_count
FROM ({REGISTRY_WIDE_SQL}) w GROUP BY municipality_name
"""

COUNT_BY_ACTIVITY_SQL = f"""
SELECT activity_name, count(activity_name) AS establishment_count
FROM ({REGISTRY_WIDE_SQL}) w GROUP BY activity_name
"""

TOP_MUNICIPALITIES_SQL = f"""
SELECT * FROM ({COUNT_BY_MUNICIPALITY_SQL}) x
ORDER BY establishment_count DESC, municipality_name COLLATE "C" ASC NULLS LAST LIMIT 50
"""

TOP_ACTIVITIES_SQL = f"""
SELECT * FROM ({COUNT_BY_ACTIVITY_SQL}) x
ORDER BY establishment_count DESC, activity_name COLLATE "C" ASC NULLS LAST LIMIT 50
"""

COMPANY_PARTNERS_SQL = """
SELECT DISTINCT company_id, partner_name, partner_tax_id, qualification_code
FROM partners WHERE snapshot = '2402'
"""

DISTINCT_ESTABLISHMENTS_SQL = f"SELECT DISTINCT {_E16} FROM establishments WHERE snapshot = '2402'"

PROJECT_ESTABLISHMENTS_SQL = f"SELECT {_E16} FROM establishments WHERE snapshot = '2402'"
PROJECT_COMPANIES_SQL = "SELECT company_id, legal_name, size_code, legal_nature_code FROM companies WHERE snapshot = '2402'"
PROJECT_TAX_REGIME_SQL = "SELECT company_id, simples_flag, mei_flag FROM tax_regime WHERE snapshot = '2402'"
PROJECT_PARTNERS_SQL = (
    "SELECT company_id, partner_name, partner_tax_id, qualification_code FROM partners WHERE snapshot = '2402'"
)
LOWER_EMAIL_SQL = "SELECT DISTINCT email, lower(email) AS email_lower FROM establishments WHERE email IS NOT NULL"

COERCE_JOIN_KEY_SQL = f"""
SELECT company_id_text, {_coerce('company_id_text')} AS company_id
FROM (SELECT DISTINCT company_id AS company_id_text FROM tax_regime)
"""

DISTINCT_LOOKUP_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'municipalities' AS lookup, CAST(municipality_code AS INTEGER) AS code, municipality_name AS label FROM municipalities
  UNION ALL SELECT 'activities', CAST(activity_code AS INTEGER), activity_name FROM activities
  UNION ALL SELECT 'legal_natures', CAST(legal_nature_code AS INTEGER), legal_nature_name FROM legal_natures
  UNION ALL SELECT 'countries', CAST(country_code AS INTEGER), country_name FROM countries
  UNION ALL SELECT 'qualifications', CAST(qualification_code AS INTEGER), qualification_name FROM qualifications
  UNION ALL SELECT 'status_reasons', CAST(status_reason_code AS INTEGER), status_reason_name FROM status_reasons
)
"""

DEFAULT_TAX_FLAGS_SQL = f"""
WITH ids AS (SELECT DISTINCT company_id FROM establishments WHERE snapshot = '2402' AND company_id IS NOT NULL),
t AS (SELECT {_coerce('company_id')} AS company_id, simples_flag, mei_flag
      FROM (SELECT DISTINCT company_id, simples_flag, mei_flag FROM tax_regime WHERE snapshot = '2402'))
SELECT ids.company_id, coalesce(t.simples_flag, 'N') AS simples_flag, coalesce(t.mei_flag, 'N') AS mei_flag
FROM ids LEFT JOIN t ON t.company_id = ids.company_id
"""

JOIN_TAX_REGIME_SQL = f"""
WITH e AS (SELECT DISTINCT {_E16} FROM establishments WHERE snapshot = '2402'),
t AS (SELECT {_coerce('company_id')} AS company_id, simples_flag, mei_flag
      FROM (SELECT DISTINCT company_id, simples_flag, mei_flag FROM tax_regime WHERE snapshot = '2402'))
SELECT e.company_id, e.branch_no, t.simples_flag, t.mei_flag FROM e LEFT JOIN t ON t.company_id = e.company_id
"""

JOIN_MUNICIPALITY_SQL = f"""
WITH e AS (SELECT DISTINCT {_E16} FROM establishments WHERE snapshot = '2402'),
m AS (SELECT DISTINCT municipality_code, municipality_name FROM municipalities)
SELECT e.company_id, e.branch_no, e.municipality_code, m.municipality_name
FROM e LEFT JOIN m ON CAST(m.municipality_code AS INTEGER) = e.municipality_code
"""

JOIN_ACTIVITY_SQL = f"""
WITH e AS (SELECT DISTINCT {_E16} FROM establishments WHERE snapshot = '2402'),
a AS (SELECT DISTINCT activity_code, activity_name FROM activities)
SELECT e.company_id, e.branch_no, e.activity_code, a.activity_name
FROM e LEFT JOIN a ON a.activity_code = e.activity_code
"""

JOIN_COMPANY_SQL = f"""
WITH e AS (SELECT DISTINCT {_E16} FROM establishments WHERE snapshot = '2402'),
c AS (SELECT DISTINCT company_id, legal_name, size_code, legal_nature_code FROM companies WHERE snapshot = '2402')
SELECT e.company_id, e.branch_no, c.legal_name, c.size_code, c.legal_nature_code
FROM e LEFT JOIN c ON c.company_id = e.company_id
"""

JOIN_LEGAL_NATURE_SQL = """
WITH c AS (SELECT DISTINCT company_id, legal_name, size_code, legal_nature_code FROM companies WHERE snapshot = '2402'),
n AS (SELECT DISTINCT legal_nature_code, legal_nature_name FROM legal_natures)
SELECT c.* FROM c JOIN n ON CAST(n.legal_nature_code AS INTEGER) = c.legal_nature_code
"""

FILTER_LEGAL_NATURE_SQL = f"SELECT * FROM ({JOIN_LEGAL_NATURE_SQL}) x WHERE legal_nature_code IN ({_ALLOWED})"

TOP_MUNICIPALITIES_BY_STATE_SQL = f"""
SELECT state, CAST(rank AS INTEGER) AS rank, municipality_name, establishment_count FROM (
  SELECT state, municipality_name, count(*) AS establishment_count,
         row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, municipality_name COLLATE "C") AS rank
  FROM ({REGISTRY_WIDE_SQL}) w WHERE municipality_name IS NOT NULL
  GROUP BY state, municipality_name) x
WHERE rank <= 5
"""

MEI_SHARE_BY_ACTIVITY_SQL = f"""
SELECT activity_name, count(*) AS active, count(*) FILTER (WHERE mei_flag = 'S') AS mei,
       CAST(count(*) FILTER (WHERE mei_flag = 'S') AS DOUBLE) / count(*) AS mei_share
FROM ({REGISTRY_WIDE_SQL}) w WHERE status_code = 2 GROUP BY activity_name
"""

ACTIVE_SHARE_BY_MUNICIPALITY_SQL = f"""
SELECT municipality_name, count(*) AS establishments, count(*) FILTER (WHERE status_code = 2) AS active,
       CAST(count(*) FILTER (WHERE status_code = 2) AS DOUBLE) / count(*) AS active_share
FROM ({REGISTRY_WIDE_SQL}) w GROUP BY municipality_name
"""

ACTIVE_BY_ACTIVITY_DIVISION_SQL = f"""
SELECT state, CASE WHEN activity_code BETWEEN 0 AND 9999999 THEN CAST(activity_code // 100000 AS INTEGER) END
         AS activity_division, count(*) AS active_establishments
FROM ({REGISTRY_WIDE_SQL}) w WHERE status_code = 2 GROUP BY 1, 2
"""

SEGMENT_CONTACT_LIST_SQL = f"""
SELECT DISTINCT company_id, branch_no, email, municipality_name FROM ({MAILING_LIST_SQL}) m
WHERE state = 'SP' AND size_code IN (1, 3) AND starts_with(activity_name, 'COMERCIO VAREJISTA DE')
"""

SHARED_CONTACT_EMAILS_SQL = """
WITH r AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm, company_id, branch_no
           FROM establishments WHERE snapshot = '2402' AND email IS NOT NULL AND company_id IS NOT NULL)
SELECT email_norm, count(DISTINCT company_id) AS company_count, count(*) AS establishment_count
FROM r WHERE email_norm <> '' GROUP BY email_norm HAVING count(DISTINCT company_id) >= 5
"""

MAILING_LIST_UNIQUE_EMAILS_SQL = f"""
WITH m AS (SELECT regexp_replace(lower(email), '^\\s+|\\s+$', '', 'g') AS email_norm, company_id, branch_no
           FROM ({REGISTRY_WIDE_SQL}) w WHERE email IS NOT NULL AND status_code = 2)
SELECT email_norm, arg_min(company_id, (company_id, branch_no IS NULL, branch_no)) AS company_id,
       arg_min(branch_no, (company_id, branch_no IS NULL, branch_no)) AS branch_no, count(*) AS rows
FROM m WHERE email_norm <> '' GROUP BY email_norm
"""
