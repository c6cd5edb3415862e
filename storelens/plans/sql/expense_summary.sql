WITH e AS (
    -- A category outside the chart of accounts (or null) is 'other'.
    SELECT CASE WHEN lower(trim(category)) IN ('sales', 'cost of goods', 'marketing', 'payroll', 'rent', 'utilities',
                                               'software', 'travel', 'misc', 'refunds', 'vat')
                THEN lower(trim(category)) ELSE 'other' END AS category,
           date_trunc('month', posted_on)::DATE AS month, amount, tags
    FROM ledger_entries WHERE lower(trim(kind)) = 'expense'
)
SELECT category, month,
       CAST(abs(sum(amount)) AS DECIMAL(24, 2)) AS total,
       CAST(abs(coalesce(sum(amount) FILTER (WHERE list_contains(tags, 'recurring')), 0)) AS DECIMAL(24, 2)) AS recurring,
       CAST(abs(coalesce(sum(amount) FILTER (WHERE list_contains(tags, 'deductible')), 0)) AS DECIMAL(24, 2)) AS deductible_full,
       CAST(abs(coalesce(sum(amount) FILTER (WHERE list_contains(tags, 'partial_deductible')), 0)) AS DECIMAL(24, 2)) AS deductible_partial,
       CAST(abs(coalesce(sum(amount) FILTER (WHERE NOT list_contains(tags, 'deductible') AND NOT list_contains(tags, 'partial_deductible')), 0)) AS DECIMAL(24, 2)) AS undetermined
FROM e GROUP BY 1, 2
