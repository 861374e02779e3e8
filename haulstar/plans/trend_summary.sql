-- Reference result of trend_summary in DuckDB SQL, after the shared table expressions.
WITH ytd AS (
    SELECT a.year, a.month, sum(b.total_revenue) AS ytd_revenue
    FROM month_parts a JOIN month_parts b ON b.year = a.year AND b.month <= a.month GROUP BY a.year, a.month),
chg AS (
    SELECT a.year, a.month,
        CASE WHEN a.total_revenue IS NULL AND y.total_revenue IS NULL THEN NULL
             ELSE coalesce((coalesce(a.total_revenue, 0) - coalesce(y.total_revenue, 0)) / nullif(y.total_revenue, 0), 0) END AS revenue_yoy_change,
        CASE WHEN a.total_revenue IS NULL AND m.total_revenue IS NULL THEN NULL
             ELSE coalesce((coalesce(a.total_revenue, 0) - coalesce(m.total_revenue, 0)) / nullif(m.total_revenue, 0), 0) END AS revenue_mom_change,
        CASE WHEN a.sla_compliance IS NULL AND m.sla_compliance IS NULL THEN NULL
             ELSE coalesce(a.sla_compliance, 0) - coalesce(m.sla_compliance, 0) END AS sla_mom_variance
    FROM month_parts a
    LEFT JOIN month_parts y ON y.month_index = a.month_index - 12
    LEFT JOIN month_parts m ON m.month_index = a.month_index - 1)
SELECT ytd.year, ytd.month, ytd.ytd_revenue, chg.revenue_yoy_change, chg.revenue_mom_change, chg.sla_mom_variance
FROM ytd JOIN chg ON chg.year = ytd.year AND chg.month = ytd.month
