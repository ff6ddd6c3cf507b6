-- Calendar rows with everything that cleaning derives for them.
-- uses: asked_nights, median_price
SELECT *,
       coalesce(own_price, listing_price, (SELECT amount FROM median_price)) AS price,
       CASE WHEN own_price IS NOT NULL THEN 'own' WHEN listing_price IS NOT NULL THEN 'listing'
            WHEN (SELECT amount FROM median_price) IS NOT NULL THEN 'median'
            ELSE 'none' END AS price_source,
       (available IS NOT DISTINCT FROM 't')::SMALLINT AS available_flag,
       (available IS NULL OR available = 'f')::SMALLINT AS booked_flag
FROM asked_nights
