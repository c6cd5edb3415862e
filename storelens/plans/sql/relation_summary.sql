SELECT s.shopper_id, count(m.store_id) AS stores, string_agg(m.store_name, ', ' ORDER BY m.store_name) AS store_names
FROM shoppers s
LEFT JOIN (SELECT DISTINCT shopper_id, store_id FROM purchases) p ON p.shopper_id = s.shopper_id
LEFT JOIN store_master m ON m.store_id = p.store_id
GROUP BY s.shopper_id
