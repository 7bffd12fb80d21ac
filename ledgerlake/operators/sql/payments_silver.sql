-- Typed, deduplicated payments, latest delivery winning (DuckDB).
WITH {payment_checks}
SELECT * FROM silver
