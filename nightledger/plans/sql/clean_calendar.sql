-- uses: priced_nights
SELECT listing_id, date, coalesce(available, 'f') AS available, price, price_source
FROM priced_nights
