-- uses: mapped_rows
SELECT zoom, floor(latitude * scale)::INT AS cell_y, floor(longitude * scale)::INT AS cell_x,
       count(DISTINCT id) AS listing_count, avg(price) AS average_daily_price,
       avg(booked_flag) AS booking_rate, sum(revenue)::DECIMAL(22, 2) AS estimated_revenue
FROM (SELECT *, unnest([1, 2, 3]) AS zoom, unnest([10, 100, 1000]) AS scale FROM mapped_rows)
GROUP BY ALL
