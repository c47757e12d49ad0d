-- The orders, with a day gap that is null rather than NaN.
SELECT *, CASE WHEN NOT isnan(days_since_prior_order) THEN days_since_prior_order END AS gap
FROM basket_orders
