${sales_by_month}
