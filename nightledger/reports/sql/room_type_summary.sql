-- uses: market_rows
SELECT room_type, count(DISTINCT id) AS listing_count, avg(price) AS average_daily_price,
       sum(booked_flag)::BIGINT AS unavailable_nights, avg(booked_flag) AS booking_rate,
       avg(available_flag) AS availability_rate, sum(revenue)::DECIMAL(22, 2) AS estimated_revenue
FROM market_rows WHERE id IS NOT NULL GROUP BY ALL
