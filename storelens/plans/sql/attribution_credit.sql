-- needs: conversion_touches
, p AS (
    SELECT *, count(*) OVER (PARTITION BY cid) AS n,
           row_number() OVER (PARTITION BY cid ORDER BY occurred_at, touch_id) AS pos,
           power(2.0, -((epoch_us(conv_at) - epoch_us(occurred_at)) / 86400000000.0) / 7.0) AS decay
    FROM q
),
c AS (
    SELECT ch, value, 1.0 / n AS linear, decay / sum(decay) OVER (PARTITION BY cid) AS time_decay,
           CASE WHEN n = 1 THEN 1.0 WHEN n = 2 THEN 0.5 WHEN pos = 1 OR pos = n THEN 0.4 ELSE 0.2 / (n - 2) END AS position
    FROM p
)
SELECT model, ch AS channel, sum(credit) AS conversions, sum(credit * value) AS value_credit
FROM (
    SELECT 'linear' AS model, ch, value, linear AS credit FROM c
    UNION ALL SELECT 'time_decay', ch, value, time_decay FROM c
    UNION ALL SELECT 'position', ch, value, position FROM c
)
GROUP BY 1, 2
