-- needs: conversion_touches
, ordered AS (
    SELECT *, lag(ch) OVER (PARTITION BY cid ORDER BY occurred_at, touch_id) AS prev,
           row_number() OVER (PARTITION BY cid ORDER BY occurred_at, touch_id) AS pos
    FROM q
),
paths AS (
    SELECT cid, string_agg(ch, ' > ' ORDER BY pos) AS path FROM ordered WHERE prev IS NULL OR prev <> ch GROUP BY cid
),
last AS (SELECT cid, arg_max(ch, (occurred_at, touch_id)) AS last FROM q GROUP BY cid)
SELECT coalesce(p.path, 'none') AS path, count(*) AS conversions, sum(c.value) AS value
FROM conv c LEFT JOIN paths p USING (cid) GROUP BY 1
UNION ALL
SELECT 'assist:' || a.ch, count(*), sum(c.value)
FROM (SELECT DISTINCT cid, ch FROM q) a JOIN last l USING (cid) JOIN conv c USING (cid)
WHERE a.ch <> l.last GROUP BY 1
