-- For QUALIFY: whether a row passes validation.
pkid_invoice IS NOT NULL AND count(*) OVER (PARTITION BY pkid_invoice) = 1 AND NOT ${is_faulty}
