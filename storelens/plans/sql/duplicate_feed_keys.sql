-- needs: store_facts
SELECT delivery_id, store_id, day, copies, distinct_versions, distinct_versions > 1 AS conflicting
FROM feed_keys WHERE copies >= 2
