-- The sum of a group's finite totals, 0 without any.
coalesce(sum(total_cost_invoice) FILTER (isfinite(total_cost_invoice)), 0)
