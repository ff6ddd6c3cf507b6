-- uses: mapped_rows
SELECT latitude, longitude, count(DISTINCT id) AS listing_count, avg(price) AS average_daily_price,
       avg(booked_flag) AS booking_rate, sum(revenue)::DECIMAL(22, 2) AS estimated_revenue
FROM mapped_rows GROUP BY ALL
