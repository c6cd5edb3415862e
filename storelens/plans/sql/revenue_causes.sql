-- needs: store_facts
, sums AS (
    SELECT store_name, day >= cw_start AS now, sum(visits) AS v, sum(net_sales_transactions) AS t, sum(net_sales_items) AS i,
           sum(net_sales_amount) AS r
    FROM open_facts, anchor WHERE day BETWEEN cw_start AND a OR day BETWEEN cw_start_ly AND a_ly GROUP BY ALL
),
both_years AS (
    SELECT n.store_name, n.r - l.r AS change, n.r AS r1, l.r AS r0,
           n.r IS NOT NULL AND l.r IS NOT NULL AND n.v > 0 AND n.t > 0 AND n.i > 0 AND l.v > 0 AND l.t > 0 AND l.i > 0 AS known,
           -- Revenue after each factor in turn has moved to this year's value.
           n.v * (l.r / l.v) AS s1, n.t * (l.r / l.t) AS s2, n.i * (l.r / l.i) AS s3
    FROM sums n JOIN sums l ON n.store_name = l.store_name AND n.now AND NOT l.now
),
effects AS (
    SELECT store_name, change, CASE WHEN known THEN s1 - r0 END AS v, CASE WHEN known THEN s2 - s1 END AS c,
           CASE WHEN known THEN s3 - s2 END AS u, CASE WHEN known THEN r1 - s3 END AS p
    FROM both_years
)
SELECT store_name, change AS revenue_change, v AS visits_effect, c AS cr_effect, u AS upt_effect, p AS asp_effect,
       (SELECT name FROM (VALUES ('visits', v, 1), ('cr', c, 2), ('upt', u, 3), ('asp', p, 4)) f(name, effect, nth)
        WHERE effect * sign(change) > 0 ORDER BY effect * sign(change) DESC, nth LIMIT 1) AS main_cause
FROM effects
