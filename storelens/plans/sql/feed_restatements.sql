-- needs: store_facts
, d AS (
    SELECT account_id, day, delivery_id, lag(delivery_id) OVER (PARTITION BY account_id, day ORDER BY landed_at, delivery_id) AS old
    FROM (SELECT DISTINCT account_id, day, delivery_id, landed_at FROM feed_good)
),
m AS (
    SELECT account_id, day, delivery_id, store_id, net_sales_amount AS revenue,
           (visits, walk_ins, average_dwell_time, interacted_customers, interaction_rate, average_interaction_time,
            pass_by_traffic, capture_rate, net_sales_transactions, conversion_rate, sales_per_visitor, net_sales_amount,
            net_sales_items, atv, upt, asp, average_visitors_per_staff, group_rate, average_group_size, greeting_rate,
            on_time_greeting_rate)::VARCHAR AS metrics
    FROM feed_good
),
b AS (SELECT d.account_id, d.day, d.delivery_id, store_id, revenue, metrics
      FROM d JOIN m ON m.account_id = d.account_id AND m.day = d.day AND m.delivery_id = d.old),
a AS (SELECT m.* FROM d JOIN m USING (account_id, day, delivery_id) WHERE d.old IS NOT NULL)
SELECT delivery_id, account_id, day, count(b.metrics) AS stores_before, count(a.metrics) AS stores_after,
       count(*) FILTER (a.metrics IS NULL) AS dropped, count(*) FILTER (b.metrics IS NULL) AS added,
       count(*) FILTER (a.metrics <> b.metrics) AS changed, sum(b.revenue) AS revenue_before, sum(a.revenue) AS revenue_after
FROM b FULL JOIN a USING (account_id, day, delivery_id, store_id) GROUP BY delivery_id, account_id, day
