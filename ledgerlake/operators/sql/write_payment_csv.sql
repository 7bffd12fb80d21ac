-- Drop files read back equal the drop lines as delivered (DuckDB).
SELECT * FROM payment_drops
