-- Loan state at every month-end (and 2025-12-31) from each loan's origination month (DuckDB); a shared step.
snap_grid AS (
    SELECT l.loan_id, l.origination_date, l.currency, l.monthly_emi, l.term_months,
           least(last_day(CAST(g.m AS DATE)), DATE '2025-12-31') AS snapshot_date
    FROM loans l, unnest(generate_series(date_trunc('month', l.origination_date), DATE '2025-12-01',
                                         INTERVAL 1 MONTH)) AS g(m)
    WHERE l.origination_date <= DATE '2025-12-31'
), snap_paid AS (
    SELECT g.*, coalesce(sum(p.amount), 0)::DECIMAL(18,2) AS paid
    FROM snap_grid g LEFT JOIN silver p
      ON p.loan_reference_id = g.loan_id AND p.currency = g.currency AND p.status = 'SETTLED'
     AND p.payment_date <= g.snapshot_date
    GROUP BY ALL
), snap_steps AS (
    SELECT *, (monthly_emi * term_months)::DECIMAL(18,2) AS total_due,
           CASE WHEN monthly_emi <> 0
                THEN (CAST(paid * 100 AS HUGEINT) // CAST(monthly_emi * 100 AS HUGEINT))::INTEGER END
               AS paid_instalments,
           paid >= (monthly_emi * term_months)::DECIMAL(18,2) AS paid_off
    FROM snap_paid
), snapshots AS (
    SELECT loan_id, snapshot_date, paid_off,
           coalesce(greatest(0, snapshot_date - CASE WHEN NOT coalesce(paid_off, false)
               THEN CAST(origination_date + to_months(paid_instalments + 1) AS DATE) END), 0) AS dpd
    FROM snap_steps
), snapshot_states AS (
    SELECT loan_id, snapshot_date, dpd,
           CASE WHEN coalesce(paid_off, false) THEN 'Paid Off' WHEN dpd >= 90 THEN 'Default' ELSE 'Active' END AS state
    FROM snapshots
)
