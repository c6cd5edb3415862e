-- needs: store_facts
SELECT t.store_type, y.year_offset,
       coalesce(sum(f.visits), 0)::BIGINT AS visits, coalesce(sum(f.net_sales_transactions), 0)::BIGINT AS transactions,
       coalesce(sum(f.net_sales_amount), 0)::DOUBLE AS revenue,
       CASE WHEN sum(f.visits) > 0 THEN sum(f.net_sales_transactions) * 1.0 / sum(f.visits) ELSE 0 END AS cr,
       CASE WHEN sum(f.net_sales_transactions) > 0 THEN sum(f.net_sales_amount) / sum(f.net_sales_transactions) ELSE 0 END AS atv,
       CASE WHEN sum(f.net_sales_transactions) > 0 THEN sum(f.net_sales_items) * 1.0 / sum(f.net_sales_transactions) ELSE 0 END AS upt
FROM (VALUES ('Boutique'), ('Counter W Refr.'), ('Street')) t(store_type)
CROSS JOIN (VALUES (0), (1)) y(year_offset)
CROSS JOIN anchor
LEFT JOIN open_facts f ON f.store_type = t.store_type
     AND ((y.year_offset = 0 AND f.day BETWEEN cw_start AND a) OR (y.year_offset = 1 AND f.day BETWEEN cw_start_ly AND a_ly))
GROUP BY t.store_type, y.year_offset
