-- needs: store_facts
SELECT store_type, avg_cr, avg_atv, avg_upt,
       CASE WHEN avg_cr <> 0 THEN avg_cr * 1.05 ELSE 0 END AS cr_target,
       CASE WHEN avg_atv <> 0 THEN avg_atv * 1.03 ELSE 0 END AS atv_target,
       CASE WHEN avg_upt <> 0 THEN avg_upt * 1.03 ELSE 0 END AS upt_target
FROM (
    SELECT store_type, coalesce(avg(cr), 0) AS avg_cr, coalesce(avg(atv), 0) AS avg_atv, coalesce(avg(upt), 0) AS avg_upt
    FROM (
        SELECT store_name, store_type,
               CASE WHEN sum(visits) > 0 THEN sum(net_sales_transactions) * 1.0 / sum(visits) ELSE 0 END AS cr,
               CASE WHEN sum(net_sales_transactions) > 0 THEN sum(net_sales_amount) / sum(net_sales_transactions) ELSE 0 END AS atv,
               CASE WHEN sum(net_sales_transactions) > 0 THEN sum(net_sales_items) * 1.0 / sum(net_sales_transactions) ELSE 0 END AS upt
        FROM open_facts, anchor WHERE day BETWEEN cw_start AND a
        GROUP BY store_name, store_type
    ) GROUP BY store_type
)
