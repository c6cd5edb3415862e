-- The store-by-day fact table after applying every feed delivery (a CTE list, no final SELECT).
feed_parsed AS (
    SELECT delivery_id, account_id, landed_at,
        CASE WHEN regexp_matches(fields['store_id'], '^[+-]?[0-9]+$') THEN CAST(fields['store_id'] AS BIGINT) END AS store_id,
        CASE WHEN regexp_matches(fields['day'], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(fields['day'] AS DATE) END AS day,
        CASE WHEN map_contains(fields, 'store_code') THEN fields['store_code'] ELSE '' END AS store_code,
        CASE WHEN map_contains(fields, 'store_name') THEN fields['store_name'] ELSE '' END AS store_name,
        CASE WHEN map_contains(fields, 'store_metadata_1') THEN fields['store_metadata_1'] ELSE '' END AS store_type,
        CASE WHEN map_contains(fields, 'store_metadata_2') THEN fields['store_metadata_2'] ELSE '' END AS area_manager,
        CASE WHEN map_contains(fields, 'store_metadata_3') THEN fields['store_metadata_3'] ELSE '' END AS tier,
        CASE WHEN regexp_matches(fields['visits'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN trunc(CAST(fields['visits'] AS DOUBLE))::INTEGER END AS visits,
        CASE WHEN regexp_matches(fields['walk_ins'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN trunc(CAST(fields['walk_ins'] AS DOUBLE))::INTEGER END AS walk_ins,
        CASE WHEN regexp_matches(fields['average_dwell_time'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['average_dwell_time'] AS DOUBLE) END AS average_dwell_time,
        CASE WHEN regexp_matches(fields['interacted_customers'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN trunc(CAST(fields['interacted_customers'] AS DOUBLE))::INTEGER END AS interacted_customers,
        CASE WHEN regexp_matches(fields['interaction_rate'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['interaction_rate'] AS DOUBLE) END AS interaction_rate,
        CASE WHEN regexp_matches(fields['average_interaction_time'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['average_interaction_time'] AS DOUBLE) END AS average_interaction_time,
        CASE WHEN regexp_matches(fields['pass_by_traffic'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN trunc(CAST(fields['pass_by_traffic'] AS DOUBLE))::INTEGER END AS pass_by_traffic,
        CASE WHEN regexp_matches(fields['capture_rate'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['capture_rate'] AS DOUBLE) END AS capture_rate,
        CASE WHEN regexp_matches(fields['net_sales_transactions'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN trunc(CAST(fields['net_sales_transactions'] AS DOUBLE))::INTEGER END AS net_sales_transactions,
        CASE WHEN regexp_matches(fields['conversion_rate'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['conversion_rate'] AS DOUBLE) END AS conversion_rate,
        CASE WHEN regexp_matches(fields['sales_per_visitor'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['sales_per_visitor'] AS DOUBLE) END AS sales_per_visitor,
        CASE WHEN regexp_matches(fields['net_sales_amount'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['net_sales_amount'] AS DOUBLE) END AS net_sales_amount,
        CASE WHEN regexp_matches(fields['net_sales_items'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN trunc(CAST(fields['net_sales_items'] AS DOUBLE))::INTEGER END AS net_sales_items,
        CASE WHEN regexp_matches(fields['atv'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['atv'] AS DOUBLE) END AS atv,
        CASE WHEN regexp_matches(fields['upt'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['upt'] AS DOUBLE) END AS upt,
        CASE WHEN regexp_matches(fields['asp'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['asp'] AS DOUBLE) END AS asp,
        CASE WHEN regexp_matches(fields['average_visitors_per_staff_at_an_hour'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['average_visitors_per_staff_at_an_hour'] AS DOUBLE) END AS average_visitors_per_staff,
        CASE WHEN regexp_matches(fields['group_rate'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['group_rate'] AS DOUBLE) END AS group_rate,
        CASE WHEN regexp_matches(fields['average_group_size'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['average_group_size'] AS DOUBLE) END AS average_group_size,
        CASE WHEN regexp_matches(fields['greeting_rate'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['greeting_rate'] AS DOUBLE) END AS greeting_rate,
        CASE WHEN regexp_matches(fields['on_time_greeting_rate'], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(fields['on_time_greeting_rate'] AS DOUBLE) END AS on_time_greeting_rate,
        list_sort(map_entries(fields)) AS canon,
        len(list_filter(map_entries(fields), lambda e: e.key IN ('visits', 'walk_ins', 'average_dwell_time', 'interacted_customers', 'interaction_rate', 'average_interaction_time', 'pass_by_traffic', 'capture_rate', 'net_sales_transactions', 'conversion_rate', 'sales_per_visitor', 'net_sales_amount', 'net_sales_items', 'atv', 'upt', 'asp', 'average_visitors_per_staff_at_an_hour', 'group_rate', 'average_group_size', 'greeting_rate', 'on_time_greeting_rate')
            AND e.value IS NOT NULL AND e.value <> '' AND NOT regexp_matches(e.value, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))) > 0 AS has_bad
    FROM report_rows
),
feed_keys AS (
    SELECT delivery_id, store_id, day, count(*) AS copies, count(DISTINCT canon) AS distinct_versions
    FROM feed_parsed WHERE store_id IS NOT NULL AND day IS NOT NULL
    GROUP BY delivery_id, store_id, day
),
feed_rejected AS (SELECT DISTINCT delivery_id FROM feed_keys WHERE distinct_versions > 1),
feed_good AS (
    SELECT DISTINCT ON (account_id, day, delivery_id, store_id) *
    FROM feed_parsed
    WHERE store_id IS NOT NULL AND day IS NOT NULL AND NOT has_bad
      AND delivery_id NOT IN (SELECT delivery_id FROM feed_rejected)
),
feed_winner AS (
    SELECT account_id, day, delivery_id FROM (
        SELECT account_id, day, delivery_id,
               row_number() OVER (PARTITION BY account_id, day ORDER BY landed_at DESC, delivery_id DESC) AS rn
        FROM (SELECT DISTINCT account_id, day, delivery_id, landed_at FROM feed_good)
    ) WHERE rn = 1
),
facts AS (
    SELECT g.account_id, g.store_id, g.store_code, g.store_name, g.store_type, g.area_manager, g.tier, g.day,
           g.visits, g.walk_ins, g.average_dwell_time, g.interacted_customers, g.interaction_rate, g.average_interaction_time, g.pass_by_traffic, g.capture_rate, g.net_sales_transactions, g.conversion_rate, g.sales_per_visitor, g.net_sales_amount, g.net_sales_items, g.atv, g.upt, g.asp, g.average_visitors_per_staff, g.group_rate, g.average_group_size, g.greeting_rate, g.on_time_greeting_rate, g.delivery_id, g.landed_at AS synced_at
    FROM feed_good g JOIN feed_winner w USING (account_id, day, delivery_id)
),
open_facts AS (
    SELECT * FROM facts
    WHERE store_name IS NOT NULL
      AND store_name NOT IN (SELECT store_name FROM store_master WHERE closed_on IS NOT NULL AND store_name IS NOT NULL)
),
anchor AS (
    SELECT a, CAST(date_trunc('week', a) AS DATE) AS cw_start,
           CAST(date_trunc('week', a) AS DATE) - 7 AS lw_start, CAST(date_trunc('week', a) AS DATE) - 1 AS lw_end,
           CAST(date_trunc('month', a) AS DATE) AS month_start,
           CAST(a - INTERVAL 1 YEAR AS DATE) AS a_ly,
           CAST(CAST(date_trunc('week', a) AS DATE) - INTERVAL 1 YEAR AS DATE) AS cw_start_ly,
           CAST(CAST(date_trunc('month', a) AS DATE) - INTERVAL 1 YEAR AS DATE) AS month_start_ly
    FROM (SELECT max(day) AS a FROM facts)
)
