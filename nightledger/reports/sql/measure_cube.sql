-- uses: market_rows, clean_listings
SELECT level, coalesce(month_name, 'All') AS month_name, coalesce(room, 'All') AS room_type,
       coalesce(area, 'All') AS neighbourhood_group_cleansed, listing_count, nights, booking_rate,
       average_daily_price, estimated_revenue,
       estimated_revenue::DOUBLE / listing_count AS revenue_per_listing
FROM (SELECT *, (SELECT count(*) FROM clean_listings
                 WHERE (room IS NULL OR room = room_type)
                   AND (area IS NULL OR area = neighbourhood_group_cleansed)) AS listing_count
      FROM (SELECT grouping(month_name, room, area)::INT AS level, month_name, room, area,
                   count(*) AS nights, avg(booked_flag) AS booking_rate,
                   avg(price) AS average_daily_price,
                   sum(revenue)::DECIMAL(22, 2) AS estimated_revenue
            FROM (SELECT *, monthname(date) AS month_name, room_type AS room,
                         neighbourhood_group_cleansed AS area
                  FROM market_rows WHERE known AND date IS NOT NULL)
            GROUP BY CUBE (month_name, room, area)))
WHERE nights > 0
