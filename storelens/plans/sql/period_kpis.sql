-- needs: store_facts
, kpi_windows AS (
    SELECT 'day' AS period, a AS s, a AS e, a_ly AS sl, a_ly AS el FROM anchor
    UNION ALL SELECT 'week', cw_start, a, cw_start_ly, a_ly FROM anchor
    UNION ALL SELECT 'month', month_start, a, month_start_ly, a_ly FROM anchor
),
kpi_agg AS (
    SELECT w.period, y.yo,
           sum(visits)::DOUBLE AS visits, sum(walk_ins)::DOUBLE AS walk_ins, sum(pass_by_traffic)::DOUBLE AS pass_by,
           sum(net_sales_transactions)::DOUBLE AS transactions, sum(net_sales_amount)::DOUBLE AS revenue,
           sum(net_sales_items)::DOUBLE AS items,
           CASE WHEN sum(visits) > 0 THEN sum(net_sales_transactions) * 1.0 / sum(visits) ELSE 0 END::DOUBLE AS cr,
           CASE WHEN sum(net_sales_transactions) > 0 THEN sum(net_sales_amount) / sum(net_sales_transactions) ELSE 0 END::DOUBLE AS atv,
           CASE WHEN sum(net_sales_transactions) > 0 THEN sum(net_sales_items) * 1.0 / sum(net_sales_transactions) ELSE 0 END::DOUBLE AS upt,
           CASE WHEN sum(net_sales_items) > 0 THEN sum(net_sales_amount) / sum(net_sales_items) ELSE 0 END::DOUBLE AS asp,
           CASE WHEN sum(pass_by_traffic) > 0 THEN sum(walk_ins) * 1.0 / sum(pass_by_traffic) END::DOUBLE AS capture_rate,
           avg(interaction_rate)::DOUBLE AS interaction_rate, avg(greeting_rate)::DOUBLE AS greeting_rate
    FROM kpi_windows w CROSS JOIN (VALUES (0), (1)) y(yo)
    LEFT JOIN open_facts f ON (y.yo = 0 AND f.day BETWEEN w.s AND w.e) OR (y.yo = 1 AND f.day BETWEEN w.sl AND w.el)
    GROUP BY w.period, y.yo
),
kpi_long AS (
    SELECT period, yo, measure, val FROM kpi_agg
    UNPIVOT INCLUDE NULLS (val FOR measure IN (visits, walk_ins, pass_by, transactions, revenue, items, cr, atv, upt,
                                               asp, capture_rate, interaction_rate, greeting_rate))
),
kpi_pair AS (
    SELECT period, measure, max(val) FILTER (WHERE yo = 0) AS current, max(val) FILTER (WHERE yo = 1) AS last_year
    FROM kpi_long GROUP BY period, measure
)
SELECT period, measure, current, last_year,
       CASE WHEN current IS NULL OR last_year IS NULL OR current = 0 OR last_year = 0 THEN NULL
            WHEN measure IN ('visits', 'walk_ins', 'pass_by', 'transactions', 'revenue', 'items')
                THEN (current - last_year) / last_year
            ELSE current - last_year END AS yoy_change
FROM kpi_pair
