WITH led AS (
    -- A category outside the chart of accounts (or null) is 'other'.
    SELECT store_id, date_trunc('month', posted_on)::DATE AS month, lower(trim(kind)) AS kind,
           CASE WHEN lower(trim(category)) IN ('sales', 'cost of goods', 'marketing', 'payroll', 'rent', 'utilities',
                                               'software', 'travel', 'misc', 'refunds', 'vat')
                THEN lower(trim(category)) ELSE 'other' END AS category,
           amount
    FROM ledger_entries
),
g AS (
    SELECT store_id, month,
           coalesce(sum(amount) FILTER (WHERE kind = 'revenue'), 0) - abs(coalesce(sum(amount) FILTER (WHERE kind = 'refund'), 0)) AS revenue,
           abs(coalesce(sum(amount) FILTER (WHERE kind = 'cogs'), 0)) AS cogs,
           abs(coalesce(sum(amount) FILTER (WHERE kind = 'expense'), 0)) AS expenses,
           abs(coalesce(sum(amount) FILTER (WHERE kind = 'tax'), 0)) AS tax
    FROM led GROUP BY GROUPING SETS ((store_id, month), (month))
),
cats AS (
    SELECT store_id, month, category, abs(sum(amount)) AS total
    FROM led WHERE kind = 'expense' GROUP BY GROUPING SETS ((store_id, month, category), (month, category))
),
top AS (
    SELECT store_id, month, list(category ORDER BY total DESC, category) AS top_expenses
    FROM (SELECT *, row_number() OVER (PARTITION BY store_id, month ORDER BY total DESC, category) AS r FROM cats)
    WHERE r <= 3 GROUP BY store_id, month
)
SELECT g.store_id, g.month, CAST(g.revenue AS DECIMAL(24, 2)) AS revenue, CAST(g.cogs AS DECIMAL(24, 2)) AS cogs,
       CAST(g.expenses AS DECIMAL(24, 2)) AS expenses, CAST(g.revenue - g.cogs AS DECIMAL(24, 2)) AS gross,
       CAST(g.revenue - g.cogs - g.expenses - g.tax AS DECIMAL(24, 2)) AS net,
       CASE WHEN g.revenue <> 0 THEN (g.revenue - g.cogs)::DOUBLE / g.revenue::DOUBLE END AS gross_margin,
       CASE WHEN g.revenue <> 0 THEN (g.revenue - g.cogs - g.expenses - g.tax)::DOUBLE / g.revenue::DOUBLE END AS net_margin,
       CASE WHEN g.revenue <> 0 THEN g.expenses::DOUBLE / g.revenue::DOUBLE END AS expense_ratio,
       coalesce(t.top_expenses, []::VARCHAR[]) AS top_expenses
FROM g LEFT JOIN top t ON t.month = g.month AND t.store_id IS NOT DISTINCT FROM g.store_id
