-- uses: night_updates
SELECT listing_id, date, update_id, scraped_at, available, price,
       last_value(price IGNORE NULLS) OVER in_order AS last_known_price
FROM night_updates
WHERE listing_id IS NOT NULL AND date IS NOT NULL
WINDOW in_order AS (PARTITION BY listing_id, date ORDER BY scraped_at, update_id)
QUALIFY lead(update_id) OVER in_order IS NULL
