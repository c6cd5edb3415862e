-- needs: store_facts
, m AS (
    SELECT store_type, date_trunc('month', day)::DATE AS month, sum(coalesce(net_sales_amount, 0)) AS revenue
    FROM open_facts, anchor WHERE day < month_start GROUP BY 1, 2
),
x AS (
    SELECT m.*, lag(revenue) OVER (PARTITION BY store_type ORDER BY month) AS prev
    FROM m, anchor WHERE month >= (month_start - INTERVAL 6 MONTH)::DATE AND month < month_start
)
SELECT store_type, avg(revenue) AS mean, stddev_samp(revenue) AS stddev,
       avg(CASE WHEN prev <> 0 THEN (revenue - prev) / prev END) AS mean_growth,
       arg_min(month, (-revenue, month)) AS best_month, arg_min(month, (revenue, month)) AS worst_month,
       arg_max(revenue, month) * (1 + avg(CASE WHEN prev <> 0 THEN (revenue - prev) / prev END)) AS next_month
FROM x GROUP BY store_type
