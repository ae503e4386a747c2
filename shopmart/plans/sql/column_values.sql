-- Distinct order statuses, most frequent first, ties by value, NULL last.
SELECT status, count(*) AS occurrences,
       row_number() OVER (ORDER BY count(*) DESC, status ASC NULLS LAST) AS rank
FROM shop_orders GROUP BY status
