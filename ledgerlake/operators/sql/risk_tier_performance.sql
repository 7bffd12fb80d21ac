-- Default and payoff rates by risk tier and score band on 2025-12-31 (DuckDB).
WITH {loan_checks}, {payment_checks}, {loan_state_steps}
SELECT l.risk_tier, (floor(l.internal_credit_score / 50) * 50)::INTEGER AS score_band, count(*) AS loan_count,
       count(*) FILTER (WHERE s.state = 'Default') AS default_count,
       count(*) FILTER (WHERE s.state = 'Paid Off') AS paid_off_count,
       (count(*) FILTER (WHERE s.state = 'Default'))::DOUBLE / count(*) AS default_rate,
       (count(*) FILTER (WHERE s.state = 'Paid Off'))::DOUBLE / count(*) AS paid_off_rate,
       avg(l.apr_pct) AS avg_apr_pct
FROM state s LEFT JOIN loans l USING (loan_id) GROUP BY ALL
