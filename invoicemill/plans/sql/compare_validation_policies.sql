WITH numbers AS (
    SELECT pkid_invoice, list_distinct(flatten(list(broken))) AS flags
    FROM (${flagged_invoices}) GROUP BY pkid_invoice
), usual AS (
    SELECT [name FOR name IN ${rule_names} IF name NOT IN ('null_invoice', 'null_rows')] AS gates
), policies AS (
    SELECT 'current' AS policy, gates, gates AS rejecting FROM usual
    UNION ALL
    SELECT 'with_null_rows', gates, list_append(gates, 'null_rows') FROM usual
    UNION ALL
    SELECT 'without_' || waived, gates, [name FOR name IN gates IF name <> waived]
    FROM (SELECT gates, unnest(gates) AS waived FROM usual)
), judged AS (
    SELECT *,
        coalesce(NOT list_has_any(flags, rejecting), false) AS is_kept,
        coalesce(NOT list_has_any(flags, gates), false) AS is_kept_now
    FROM preprocessed_invoices LEFT JOIN numbers USING (pkid_invoice), policies
)
SELECT
    policy,
    category,
    count(*) FILTER (is_kept) AS kept_rows,
    count(*) FILTER (is_kept AND is_returned) AS kept_returns,
    coalesce(sum(total_cost_invoice) FILTER (is_kept AND isfinite(total_cost_invoice)), 0)
        AS total_sales,
    count(*) FILTER (is_kept <> is_kept_now) AS changed_rows
FROM judged
GROUP BY policy, category
