-- The first day shows the typed invoices, the second only its last run, on the validated ones.
WITH runs AS (
    SELECT TIMESTAMPTZ '2025-12-31 00:00:00+00' AS run_time, * FROM (${flagged_invoices})
    UNION ALL
    SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00', *, ${broken_rules} FROM processed_invoices
), entries AS (
    SELECT * FROM (SELECT run_time, unnest(broken) AS rule_name FROM runs)
    WHERE rule_name NOT IN ('duplicates_invoice', 'unvalid_dates')
    UNION ALL
    SELECT run_time, 'unvalid_dates' FROM runs WHERE date_of_invoice > run_time
    UNION ALL
    SELECT run_time, 'duplicates_invoice' FROM runs
    GROUP BY run_time, pkid_invoice HAVING count(*) > 1
), wanted AS (
    SELECT data_date, unnest(${rule_names}) AS rule_name
    FROM (VALUES ('25-12-31'), ('26-01-01')) AS days(data_date)
)
SELECT data_date, wanted.rule_name, count(run_time) AS row_count
FROM wanted
LEFT JOIN entries
    ON data_date = strftime(run_time, '%y-%m-%d') AND wanted.rule_name = entries.rule_name
GROUP BY ALL
