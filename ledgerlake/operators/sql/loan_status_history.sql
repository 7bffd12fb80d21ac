-- Type-2 history of loan state between month-end snapshots (DuckDB).
WITH {loan_checks}, {payment_checks}, {snapshot_steps}, marked AS (
    SELECT *, lag(state) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS prev_state FROM snapshot_states
), starts AS (
    SELECT loan_id, state, snapshot_date AS valid_from FROM marked
    WHERE prev_state IS NULL OR prev_state <> state
)
SELECT loan_id, state, valid_from,
       lead(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from) IS NULL AS is_current
FROM starts
