"""Plain SQL of analytic results, for checks."""

COMPANY_NAME_SEARCH_SQL = r"""
WITH searches(search_no, text) AS (VALUES
  (1, 'aurora magazine'), (2, 'Móveis Ipê'), (3, 'IPE moveis MOVEIS'), (4, 'oficina bicicletas farol ltda'),
  (5, 'Antônio Araujo'), (6, 'holding boreal'), (7, 'loja xyzzy'), (8, '???')),
q AS (SELECT DISTINCT search_no, unnest(regexp_extract_all(lower(strip_accents(text)), '[\p{L}\p{Nd}]+')) AS word FROM searches),
names AS (SELECT company_id, legal_name AS name FROM companies WHERE snapshot = '2402' AND company_id IS NOT NULL
          UNION SELECT company_id, trade_name FROM establishments WHERE snapshot = '2402' AND company_id IS NOT NULL),
w AS (SELECT DISTINCT company_id, unnest(regexp_extract_all(lower(strip_accents(name)), '[\p{L}\p{Nd}]+')) AS word FROM names),
sizes AS (SELECT company_id, count(*) AS n_words FROM w GROUP BY company_id),
weights AS (SELECT word, ln((SELECT count(*) FROM sizes) / count(*)) AS weight FROM w GROUP BY word),
scores AS (SELECT search_no, company_id, round(sum(weight), 6) AS score
           FROM q JOIN w USING (word) JOIN weights USING (word) GROUP BY search_no, company_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY search_no ORDER BY score DESC, n_words, company_id) AS rank
           FROM scores JOIN sizes USING (company_id))
SELECT search_no, rank, company_id,
       (SELECT min(legal_name COLLATE "C") FROM companies c WHERE snapshot = '2402' AND c.company_id = ranked.company_id) AS legal_name,
       score
FROM ranked WHERE rank <= 10
"""
