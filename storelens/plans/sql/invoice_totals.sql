WITH l AS (
    SELECT order_id, quantity * unit_price AS gross, coalesce(discount_pct, 0) AS d, tax_rate
    FROM (SELECT DISTINCT * FROM purchase_lines)
),
v AS (
    SELECT order_id, gross, round_even(CAST(gross * d AS DOUBLE), 2) AS disc,
           round_even(CAST((gross - gross * d) * tax_rate AS DOUBLE), 2) AS tax
    FROM l
),
o AS (
    SELECT order_id, CAST(sum(gross) AS DECIMAL(24, 2)) AS subtotal, CAST(sum(disc) AS DECIMAL(24, 2)) AS discount,
           CAST(sum(tax) AS DECIMAL(24, 2)) AS tax
    FROM v GROUP BY order_id
),
h AS (SELECT DISTINCT order_id, total_amount FROM purchases)
SELECT coalesce(o.order_id, h.order_id) AS order_id, o.subtotal, o.discount, o.tax,
       CAST(o.subtotal - o.discount + o.tax AS DECIMAL(24, 2)) AS total,
       CAST(h.total_amount AS DECIMAL(24, 2)) AS header_total,
       h.total_amount = o.subtotal - o.discount + o.tax AS matches
FROM o FULL OUTER JOIN h ON o.order_id = h.order_id
