WITH t AS (SELECT DISTINCT touch_id, visitor_id, lower(trim(event_type)) AS e FROM touches WHERE visitor_id <> 1),
users AS (
    SELECT visitor_id, bool_or(e = 'purchase') AS conv, CASE WHEN visitor_id % 2 = 0 THEN 'A' ELSE 'B' END AS variant
    FROM t GROUP BY visitor_id
),
g AS (
    SELECT variant, count(*) AS users, count_if(conv) AS converted, count_if(conv) * 1.0 / count(*) AS rate
    FROM users GROUP BY variant
),
j AS (
    SELECT g.*, a.users AS n1, a.converted AS c1, a.rate AS p1,
           (a.converted + g.converted) * 1.0 / (a.users + g.users) AS pooled, (a.rate + g.rate) / 2 AS pbar
    FROM g, (SELECT * FROM g WHERE variant = 'A') a
),
s AS (
    SELECT *, sqrt(pooled * (1 - pooled) * (1.0 / n1 + 1.0 / users)) AS se,
           CASE WHEN p1 <> rate THEN power(1.959964 * sqrt(2 * pbar * (1 - pbar)) + 0.841621 * sqrt(p1 * (1 - p1) + rate * (1 - rate)), 2)
                                     / power(p1 - rate, 2) END AS need
    FROM j
)
SELECT variant, users, converted, rate,
       CASE WHEN variant = 'B' AND p1 <> 0 THEN rate / p1 - 1 END AS lift,
       CASE WHEN variant = 'B' AND se > 0 THEN (rate - p1) / se END AS z,
       CASE WHEN variant = 'B' THEN coalesce(se > 0 AND abs((rate - p1) / se) >= 1.959964, false) END AS significant,
       CASE WHEN variant = 'B' THEN coalesce(p1 <> rate AND n1 >= ceil(need) AND users >= ceil(need), false) END AS adequate
FROM s
