-- uses: market_rows, clean_listings
SELECT year(date)::INT AS year, month(date)::INT AS month, room_type, count(*) AS nights,
       sum(booked_flag)::BIGINT AS booked_nights, avg(booked_flag) AS booking_rate,
       avg(price) AS average_daily_price, sum(revenue)::DECIMAL(22, 2) AS estimated_revenue,
       listing_count, sum(revenue)::DOUBLE / listing_count AS revenue_per_listing
FROM market_rows
JOIN (SELECT room_type, count(*) AS listing_count FROM clean_listings GROUP BY ALL)
     USING (room_type)
WHERE date IS NOT NULL
GROUP BY 1, 2, room_type, listing_count
