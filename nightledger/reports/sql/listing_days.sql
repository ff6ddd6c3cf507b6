-- Each listing id's distinct valid dates; a date is booked if any of its rows is.
-- uses: priced_nights
SELECT listing_id, known, date, max(booked_flag) AS booked_flag
FROM priced_nights WHERE listing_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
