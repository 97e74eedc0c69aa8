WITH checks AS (
    SELECT *, date_of_invoice::DATE AS invoice_day, rule_name IN broken AS is_flagged
    FROM (SELECT *, unnest(${rule_names}) AS rule_name FROM (${flagged_invoices}))
    WHERE rule_name <> 'duplicates_invoice'
), rates AS (
    SELECT rule_name, count(*) FILTER (is_flagged) / count(*) AS usual_rate FROM checks GROUP BY 1
), slices AS (
    SELECT
        rule_name,
        list_where(['invoice_day', 'warehouse_location', 'slaes_channel', 'payment_method'], [
            grouping(invoice_day) = 0, grouping(warehouse_location) = 0,
            grouping(slaes_channel) = 0, grouping(payment_method) = 0
        ]) AS origins,
        invoice_day, warehouse_location, slaes_channel, payment_method,
        count(*) AS total_rows,
        count(*) FILTER (is_flagged) AS flagged_rows
    FROM checks
    GROUP BY rule_name, CUBE (invoice_day, warehouse_location, slaes_channel, payment_method)
), telling AS (
    SELECT *, [
        [invoice_day::VARCHAR, warehouse_location, slaes_channel, payment_method][list_position(
            ['invoice_day', 'warehouse_location', 'slaes_channel', 'payment_method'], origin
        )] FOR origin IN origins
    ] AS halves
    FROM slices JOIN rates USING (rule_name)
    WHERE len(origins) IN (1, 2) AND NOT ('invoice_day' IN origins AND (
        rule_name = 'unvalid_dates' OR (rule_name = 'null_rows' AND invoice_day IS NULL)
    ))
), compared AS (
    SELECT * EXCLUDE (halves) REPLACE (
        if(len(origins) = 1, usual_rate, greatest(
            usual_rate,
            sum(flagged_rows) OVER one_half / sum(total_rows) OVER one_half,
            sum(flagged_rows) OVER other_half / sum(total_rows) OVER other_half
        )) AS usual_rate
    )
    FROM telling
    WINDOW one_half AS (PARTITION BY rule_name, origins, halves[1]),
        other_half AS (PARTITION BY rule_name, origins, halves[2])
), scored AS (
    SELECT
        rule_name,
        array_to_string(origins, ',') AS sliced_by,
        * EXCLUDE (rule_name, origins),
        flagged_rows * ln(flagged_rows / total_rows / usual_rate) + coalesce(
            (total_rows - flagged_rows)
                * ln(nullif(1 - flagged_rows / total_rows, 0) / (1 - usual_rate)),
            0
        ) AS surprise
    FROM compared
    WHERE flagged_rows > total_rows * usual_rate
)
SELECT
    rule_name,
    (row_number() OVER (
        PARTITION BY rule_name
        ORDER BY round(surprise, 6) DESC, sliced_by, invoice_day NULLS FIRST,
            warehouse_location NULLS FIRST, slaes_channel NULLS FIRST, payment_method NULLS FIRST
    ))::INT AS hotspot_rank,
    * EXCLUDE (rule_name)
FROM scored
WHERE surprise >= 12
