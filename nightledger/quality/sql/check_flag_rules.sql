-- uses: priced_nights
SELECT listing_id, date_id, available, available_flag, booked_flag
FROM priced_nights
WHERE available NOT IN ('t', 'f')
