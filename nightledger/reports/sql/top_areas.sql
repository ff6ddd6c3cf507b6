-- uses: market_rows
SELECT neighbourhood_group_cleansed, neighbourhood_cleansed, avg(price) AS average_daily_price,
       sum(booked_flag)::BIGINT AS unavailable_nights,
       sum(revenue)::DECIMAL(22, 2) AS estimated_revenue,
       rank() OVER (ORDER BY avg(price) DESC)::INT AS price_rank,
       rank() OVER (ORDER BY sum(booked_flag) DESC)::INT AS nights_rank,
       rank() OVER (ORDER BY sum(revenue) DESC)::INT AS revenue_rank
FROM market_rows WHERE known
GROUP BY neighbourhood_group_cleansed, neighbourhood_cleansed
