-- Reference result of customer_concentration in DuckDB SQL, after the shared table expressions.
SELECT customer_id, customer_name, billed_revenue, revenue_share, concentration_risk_tier FROM customer_share
