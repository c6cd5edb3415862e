-- needs: store_facts
SELECT CAST(row_number() OVER (ORDER BY uplift DESC, store_name, store_type, tier) AS INTEGER) AS position,
       store_name, store_type, tier, revenue, cr, atv, peer_cr, peer_atv, uplift,
       CASE WHEN cr_uplift >= atv_uplift THEN 'CR' ELSE 'ATV' END AS lever
FROM (
    SELECT *, cr_uplift + atv_uplift AS uplift FROM (
        SELECT r.*, coalesce(p.avg_cr, 0) AS peer_cr, coalesce(p.avg_atv, 0) AS peer_atv,
               greatest(0, coalesce(p.avg_cr, 0) - coalesce(r.cr, 0)) * r.visits
                 * (CASE WHEN r.atv IS NOT NULL AND r.atv <> 0 THEN r.atv ELSE coalesce(p.avg_atv, 0) END) AS cr_uplift,
               greatest(0, coalesce(p.avg_atv, 0) - coalesce(r.atv, 0)) * coalesce(r.transactions, 0) AS atv_uplift
        FROM (
            SELECT store_name, store_type, tier, sum(visits) AS visits, sum(net_sales_transactions) AS transactions,
                   sum(net_sales_amount)::DOUBLE AS revenue,
                   CASE WHEN sum(visits) > 0 THEN sum(net_sales_transactions) * 1.0 / sum(visits) ELSE 0 END AS cr,
                   CASE WHEN sum(net_sales_transactions) > 0 THEN sum(net_sales_amount) / sum(net_sales_transactions) ELSE 0 END AS atv
            FROM open_facts, anchor WHERE day BETWEEN cw_start AND a
            GROUP BY store_name, store_type, tier
        ) r
        LEFT JOIN (
            SELECT store_type, avg(cr) AS avg_cr, avg(atv) AS avg_atv FROM (
                SELECT store_name, store_type,
                       CASE WHEN sum(visits) > 0 THEN sum(net_sales_transactions) * 1.0 / sum(visits) ELSE 0 END AS cr,
                       CASE WHEN sum(net_sales_transactions) > 0 THEN sum(net_sales_amount) / sum(net_sales_transactions) ELSE 0 END AS atv
                FROM open_facts, anchor WHERE day BETWEEN cw_start AND a
                GROUP BY store_name, store_type
            ) GROUP BY store_type
        ) p ON r.store_type IS NOT DISTINCT FROM p.store_type
        WHERE r.visits >= 30
    )
) WHERE uplift > 0
QUALIFY position <= 5
