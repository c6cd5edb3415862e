-- needs: completed_purchases, two_date_segments
SELECT coalesce(b.segment, 'none') AS from_segment, a.segment AS to_segment, count(*) AS shoppers
FROM (SELECT * FROM segments WHERE now) a LEFT JOIN (SELECT * FROM segments WHERE NOT now) b USING (shopper_id)
GROUP BY ALL
