-- Every cleaned listing with its unfilled price, its reviews and its calendar rows.
-- uses: clean_listings, price_amounts, review_summary
SELECT l.*, p.amount AS own_price, coalesce(r.actual_review_count, 0) AS reviews, c.nights, c.booked
FROM clean_listings l
JOIN listings raw USING (id)
LEFT JOIN price_amounts p ON p.text = raw.price
LEFT JOIN review_summary r ON r.listing_id = l.id
LEFT JOIN (SELECT listing_id, count(*) AS nights,
                  count(*) FILTER (available IS NULL OR available = 'f') AS booked
           FROM calendar GROUP BY listing_id) c ON c.listing_id = l.id
