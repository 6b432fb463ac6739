"""Plain SQL of what the ledger job returns, for checking it (DuckDB over
the registry tables registered as views)."""

from __future__ import annotations

LOAD_LEDGER_SQL = """
WITH e AS (SELECT * FROM ledger_events WHERE ref_date IS NOT NULL),
d AS (SELECT ref_date,
        arg_max(download_date, (recorded_at, event_id)) FILTER (WHERE download_date IS NOT NULL) AS download_date,
        arg_max(trim(load_state), (recorded_at, event_id)) FILTER (WHERE load_state IS NOT NULL) AS load_state
      FROM e GROUP BY ref_date)
SELECT CAST(row_number() OVER (ORDER BY ref_date) AS INTEGER) AS load_id, ref_date, download_date, load_state FROM d
"""

LEDGER_GAPS_SQL = f"""
WITH l AS ({LOAD_LEDGER_SQL}),
m AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS ref_date
      FROM (SELECT unnest(generate_series(strptime(CAST(min(ref_date) AS VARCHAR), '%Y%m%d'),
                                          strptime(CAST(max(ref_date) AS VARCHAR), '%Y%m%d'),
                                          INTERVAL 1 MONTH)) AS d FROM l))
SELECT m.ref_date, l.load_state FROM m LEFT JOIN l USING (ref_date)
WHERE l.load_state IS NULL OR l.load_state <> '1'
"""
