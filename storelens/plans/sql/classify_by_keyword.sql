SELECT entry_id, category,
       coalesce(CASE WHEN category ILIKE '%rent%' THEN 'Rent & Lease' WHEN category ILIKE '%software%' THEN 'Software & Subscriptions'
                     WHEN category ILIKE '%travel%' THEN 'Travel' WHEN category ILIKE '%utilities%' THEN 'Utilities'
                     WHEN category ILIKE '%marketing%' THEN 'Advertising' END, 'Other') AS tax_category,
       CASE tax_category WHEN 'Other' THEN 'verify' WHEN 'Utilities' THEN 'partial' ELSE 'full' END AS deductible
FROM ledger_entries WHERE lower(trim(kind)) = 'expense'
