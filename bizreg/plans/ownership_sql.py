"""Plain SQL statements of what the partner and ownership jobs return, for
checking them (DuckDB over the registry tables registered as views)."""

from __future__ import annotations

_EDGES = """
SELECT DISTINCT CAST(floor(partner_tax_id / 1000000) AS BIGINT) AS owner_id, company_id
FROM partners WHERE snapshot = '2402' AND company_id IS NOT NULL AND partner_tax_id IS NOT NULL
"""

# Recursive search over the undirected graph: every node reaches every node
# of its component, so the smallest reachable id names the component.
CORPORATE_GROUPS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
u AS (SELECT owner_id AS a, company_id AS b FROM e UNION SELECT company_id, owner_id FROM e),
reach(node, other) AS (
  SELECT a, b FROM u UNION SELECT a, a FROM u
  UNION SELECT r.node, u.b FROM reach r JOIN u ON u.a = r.other),
g AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node AS company_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""

OWNERSHIP_CHAINS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
walk(company_id, owner_id, depth) AS (
  SELECT company_id, owner_id, 1 FROM e
  UNION
  SELECT w.company_id, e.owner_id, w.depth + 1 FROM walk w JOIN e ON e.company_id = w.owner_id
  WHERE w.depth < (SELECT count(*) FROM e) + 1)
SELECT company_id, owner_id, CAST(min(depth) AS INTEGER) AS depth FROM walk
WHERE owner_id <> company_id GROUP BY company_id, owner_id
"""

ULTIMATE_BENEFICIAL_OWNERS_SQL = f"""
WITH chains AS ({OWNERSHIP_CHAINS_SQL}),
people AS (SELECT DISTINCT company_id, upper(trim(partner_name)) AS person_name FROM partners
           WHERE snapshot = '2402' AND company_id IS NOT NULL AND partner_kind IN (2, 3) AND trim(partner_name) <> '')
SELECT company_id, person_name, min(depth) AS depth FROM (
  SELECT company_id, person_name, 0 AS depth FROM people
  UNION ALL
  SELECT c.company_id, p.person_name, c.depth FROM chains c JOIN people p ON p.company_id = c.owner_id)
GROUP BY company_id, person_name
"""

_PUBLISHED = """
SELECT DISTINCT company_id, partner_name, partner_tax_id, qualification_code FROM partners WHERE snapshot = '2402'
"""

_KEY = "coalesce(CAST(partner_tax_id AS VARCHAR), upper(regexp_replace(partner_name, '^\\s+|\\s+$', '', 'g')))"

PARTNER_PORTFOLIO_SQL = f"""
SELECT partner_key, min(partner_name COLLATE "C") AS partner_name, count(DISTINCT company_id) AS company_count
FROM (SELECT {_KEY} AS partner_key, company_id, partner_name FROM ({_PUBLISHED}) p WHERE company_id IS NOT NULL) k
WHERE partner_key IS NOT NULL
GROUP BY partner_key ORDER BY company_count DESC, partner_key COLLATE "C" LIMIT 50
"""

PARTNER_QUALIFICATION_PROFILE_SQL = f"""
SELECT p.qualification_code, q.name AS qualification_name, p.n AS partner_rows
FROM (SELECT qualification_code, count(*) AS n FROM ({_PUBLISHED}) x GROUP BY qualification_code) p
LEFT JOIN (SELECT qualification_code, min(qualification_name COLLATE "C") AS name FROM qualifications
           WHERE qualification_code IS NOT NULL GROUP BY qualification_code) q
  ON q.qualification_code = p.qualification_code
"""

FOREIGN_PARTNERS_BY_COUNTRY_SQL = """
SELECT f.country_code, c.name AS country_name, f.partner_count, f.company_count FROM (
  SELECT country_code, count(*) AS partner_count, count(DISTINCT company_id) AS company_count
  FROM (SELECT DISTINCT country_code, company_id, partner_name FROM partners WHERE snapshot = '2402' AND partner_kind = 3)
  GROUP BY country_code) f
LEFT JOIN (SELECT country_code, min(country_name COLLATE "C") AS name FROM countries
           WHERE country_code IS NOT NULL GROUP BY country_code) c ON c.country_code = f.country_code
"""

PARTNER_AGE_PROFILE_SQL = f"""
SELECT p.age_band_code, p.qualification_code, q.name AS qualification_name, p.n AS partners FROM (
  SELECT age_band_code, qualification_code, count(*) AS n FROM (
    SELECT DISTINCT company_id, {_KEY} AS partner_key, age_band_code, qualification_code
    FROM partners WHERE snapshot = '2402' AND company_id IS NOT NULL) k
  WHERE partner_key IS NOT NULL GROUP BY age_band_code, qualification_code) p
LEFT JOIN (SELECT qualification_code, min(qualification_name COLLATE "C") AS name FROM qualifications
           WHERE qualification_code IS NOT NULL GROUP BY qualification_code) q
  ON q.qualification_code = p.qualification_code
"""

PARTNER_CHANGES_SQL = f"""
WITH p AS (SELECT company_id, {_KEY} AS partner_key, partner_name, snapshot FROM partners
           WHERE company_id IS NOT NULL AND snapshot IN ('2401', '2402')),
s AS (SELECT company_id, partner_key, bool_or(snapshot = '2401') AS b, bool_or(snapshot = '2402') AS a,
             min(partner_name COLLATE "C") AS partner_name
      FROM p WHERE partner_key IS NOT NULL GROUP BY company_id, partner_key)
SELECT company_id, partner_key, partner_name, CASE WHEN a THEN 'joined' ELSE 'left' END AS change
FROM s WHERE a <> b
"""

EXACT_DISTINCT_PARTNERS_BY_STATE_SQL = f"""
WITH s AS (SELECT DISTINCT state, company_id FROM establishments WHERE snapshot = '2402'),
k AS (SELECT DISTINCT company_id, {_KEY} AS partner_key FROM ({_PUBLISHED}) p WHERE company_id IS NOT NULL)
SELECT s.state, CAST(count(DISTINCT k.partner_key) AS DOUBLE) AS exact_partners
FROM s LEFT JOIN k ON k.company_id = s.company_id GROUP BY s.state
"""
