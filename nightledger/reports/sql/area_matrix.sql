-- uses: market_rows
SELECT CASE grouping(m.neighbourhood_group_cleansed, m.neighbourhood_cleansed)
            WHEN 0 THEN 'neighbourhood' WHEN 1 THEN 'group' ELSE 'total' END AS level,
       coalesce(m.neighbourhood_group_cleansed, 'All') AS neighbourhood_group_cleansed,
       coalesce(m.neighbourhood_cleansed, 'All') AS neighbourhood_cleansed,
       count(DISTINCT id) AS listing_count, avg(price) AS average_daily_price,
       avg(booked_flag) AS booking_rate, sum(revenue)::DECIMAL(22, 2) AS estimated_revenue
FROM market_rows m WHERE id IS NOT NULL
GROUP BY ROLLUP (m.neighbourhood_group_cleansed, m.neighbourhood_cleansed)
