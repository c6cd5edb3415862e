-- needs: completed_purchases, two_date_segments
SELECT segment, count(*) FILTER (now) AS shoppers, count(*) FILTER (NOT now) AS previous_shoppers,
       count(*) FILTER (now) / sum(count(*) FILTER (now)) OVER () AS share,
       CAST(coalesce(sum(monetary) FILTER (now), 0) AS DOUBLE) / sum(sum(monetary) FILTER (now)) OVER () AS revenue_share,
       CAST(sum(monetary) FILTER (now) AS DOUBLE) / count(*) FILTER (now) AS mean_value,
       ['declining', 'stable', 'growing'][2 + sign(count(*) FILTER (now) - count(*) FILTER (NOT now))::INT] AS trend
FROM segments GROUP BY segment
