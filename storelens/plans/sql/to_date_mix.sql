-- needs: store_facts
SELECT "window", store_type, revenue, transactions,
       CASE WHEN sum(revenue) OVER (PARTITION BY "window") <> 0 THEN revenue / sum(revenue) OVER (PARTITION BY "window") END AS share
FROM (
    SELECT w."window", f.store_type, sum(coalesce(f.net_sales_amount, 0))::DOUBLE AS revenue,
           sum(f.net_sales_transactions)::BIGINT AS transactions
    FROM open_facts f, anchor,
         (VALUES ('mtd'), ('qtd'), ('ytd')) w("window")
    WHERE f.day <= a AND f.day >= CASE w."window" WHEN 'mtd' THEN month_start
                                                 WHEN 'qtd' THEN CAST(date_trunc('quarter', a) AS DATE)
                                                 ELSE CAST(date_trunc('year', a) AS DATE) END
    GROUP BY 1, 2
)
