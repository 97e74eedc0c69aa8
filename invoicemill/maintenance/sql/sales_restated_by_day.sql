WITH states AS (
    SELECT *, lead(changed_on) OVER (PARTITION BY pkid_invoice ORDER BY changed_on NULLS FIRST)
        AS ended_on
    FROM (
        SELECT *, changed_at::DATE AS changed_on FROM invoice_corrections
        WHERE is_deleted OR NOT ${is_faulty}
        QUALIFY row_number() OVER (
            PARTITION BY pkid_invoice, changed_on ORDER BY changed_at DESC, change_id DESC
        ) = 1
        UNION ALL BY NAME
        SELECT *, false AS is_deleted FROM processed_invoices
    )
), standing AS (
    SELECT *, year(date_of_invoice)::INT AS year, month(date_of_invoice)::INT AS month
    FROM states WHERE NOT is_deleted
), reports AS (
    SELECT year, month, changed_on AS day FROM standing
    UNION
    SELECT year, month, ended_on FROM standing WHERE ended_on IS NOT NULL
), counted AS (
    SELECT reports.*,
        if(isfinite(total_cost_invoice), total_cost_invoice, 0) AS sales,
        (changed_on IS NOT DISTINCT FROM day)::INT - ((ended_on = day) IS TRUE)::INT AS move,
        ((changed_on IS NULL OR changed_on <= day) AND (ended_on <= day) IS NOT TRUE) IS TRUE
            AS holds
    FROM reports JOIN standing
        ON reports.year IS NOT DISTINCT FROM standing.year
        AND reports.month IS NOT DISTINCT FROM standing.month
)
SELECT year, month, day AS changed_on,
    sum(move)::BIGINT AS orders_change,
    sum(move * sales) AS sales_change,
    count(*) FILTER (holds) AS num_orders,
    sum(holds::INT * sales) AS monthly_sales
FROM counted
GROUP BY year, month, day
