-- Raw status spellings with counts and the exported status each one means.
WITH c AS (SELECT status AS raw_status, count(*) AS occurrences FROM shop_orders GROUP BY 1)
SELECT raw_status,
       CASE lower(regexp_replace(raw_status, '^\s+|\s+$', '', 'g'))
            WHEN 'processing' THEN 'Processing' WHEN 'cancelled' THEN 'Cancelled'
            WHEN 'shipped' THEN 'Shipped' WHEN 'complete' THEN 'Complete'
            WHEN 'returned' THEN 'Returned' END AS canonical_status,
       coalesce(raw_status IN ('Processing', 'Cancelled', 'Shipped', 'Complete', 'Returned'), false) AS exact,
       occurrences
FROM c
