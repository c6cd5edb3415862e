SELECT DISTINCT delivery_id, store_id, day, e.key AS field, e.value AS value
FROM (
    SELECT delivery_id, fields['store_id'] AS store_id, fields['day'] AS day, unnest(map_entries(fields)) AS e
    FROM report_rows
)
WHERE e.key IN ('visits', 'walk_ins', 'average_dwell_time', 'interacted_customers', 'interaction_rate',
                'average_interaction_time', 'pass_by_traffic', 'capture_rate', 'net_sales_transactions',
                'conversion_rate', 'sales_per_visitor', 'net_sales_amount', 'net_sales_items', 'atv', 'upt', 'asp',
                'average_visitors_per_staff_at_an_hour', 'group_rate', 'average_group_size', 'greeting_rate',
                'on_time_greeting_rate')
  AND e.value IS NOT NULL AND e.value <> '' AND NOT regexp_matches(e.value, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
