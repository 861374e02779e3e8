-- Reference result of prior_year_measures in DuckDB SQL, after the shared table expressions.
SELECT a.year, a.month, a.total_revenue, b.total_revenue AS revenue_last_year,
    CASE WHEN a.total_revenue IS NULL AND b.total_revenue IS NULL THEN NULL
         ELSE coalesce((coalesce(a.total_revenue, 0) - coalesce(b.total_revenue, 0)) / nullif(b.total_revenue, 0), 0) END AS revenue_yoy_change,
    a.total_profit, b.total_profit AS profit_last_year,
    CASE WHEN a.total_profit IS NULL AND b.total_profit IS NULL THEN NULL
         ELSE coalesce((coalesce(a.total_profit, 0) - coalesce(b.total_profit, 0)) / nullif(b.total_profit, 0), 0) END AS profit_yoy_change,
    a.sla_compliance, b.sla_compliance AS sla_last_year,
    CASE WHEN a.sla_compliance IS NULL AND b.sla_compliance IS NULL THEN NULL
         ELSE coalesce(a.sla_compliance, 0) - coalesce(b.sla_compliance, 0) END AS sla_yoy_variance
FROM month_parts a LEFT JOIN month_parts b ON b.month_index = a.month_index - 12
