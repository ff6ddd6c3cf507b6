-- uses: price_amounts
SELECT listing_id, row_number() OVER in_order::INT AS version, price, room_type, valid_from,
       lead(valid_from) OVER in_order AS valid_to,
       lead(valid_from) OVER in_order IS NULL AS is_current
FROM (SELECT id AS listing_id, amount AS price, room AS room_type, scraped_at AS valid_from
      FROM (SELECT id, price, coalesce(room_type, 'Unknown') AS room, scraped_at
            FROM listing_updates
            QUALIFY row_number() OVER (PARTITION BY id, scraped_at ORDER BY update_id DESC) = 1
            UNION ALL
            SELECT id, price, coalesce(room_type, 'Unknown'), NULL FROM listings) s
      LEFT JOIN price_amounts ON text = s.price
      WINDOW seen AS (PARTITION BY id ORDER BY scraped_at NULLS FIRST)
      QUALIFY room IS DISTINCT FROM lag(room) OVER seen
           OR amount IS DISTINCT FROM lag(amount) OVER seen)
WINDOW in_order AS (PARTITION BY listing_id ORDER BY valid_from NULLS FIRST)
