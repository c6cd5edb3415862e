-- needs: store_facts
SELECT (SELECT min(day) FROM facts) AS first_day, (SELECT max(day) FROM facts) AS last_day,
       (SELECT count(DISTINCT store_name) FROM open_facts) AS open_stores,
       a AS anchor, cw_start, lw_start, lw_end, month_start, a_ly AS anchor_ly
FROM anchor
