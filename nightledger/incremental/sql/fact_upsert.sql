-- uses: build_fact_availability, stream_night_state, clean_listings, median_price
WITH latest AS (
    SELECT listing_id, strftime(date, '%Y%m%d')::INT AS date_id,
           (available = 't')::SMALLINT AS available_flag,
           (available = 'f')::SMALLINT AS booked_flag,
           coalesce(u.price, l.price, (SELECT amount FROM median_price)) AS price, update_id
    FROM stream_night_state u LEFT JOIN clean_listings l ON id = listing_id)
SELECT * EXCLUDE (update_id), (booked_flag * price)::DECIMAL(12, 2) AS estimated_revenue, update_id
FROM latest
UNION ALL
SELECT *, NULL FROM build_fact_availability ANTI JOIN latest USING (listing_id, date_id)
