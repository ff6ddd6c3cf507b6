-- uses: market_rows
SELECT neighbourhood_group_cleansed, count(DISTINCT id) AS listing_count,
       avg(price) AS average_daily_price, avg(booked_flag) AS booking_rate,
       sum(revenue)::DECIMAL(22, 2) AS estimated_revenue
FROM market_rows WHERE id IS NOT NULL GROUP BY ALL
