-- uses: market_rows, clean_listings
SELECT month_name, room AS room_type, area AS neighbourhood_group_cleansed,
       (SELECT count(*) FROM clean_listings l
        WHERE coalesce(nullif(l.room_type, ''), '(Blank)') = room
          AND coalesce(nullif(l.neighbourhood_group_cleansed, ''), '(Blank)') = area)
           AS listing_count,
       * EXCLUDE (month_name, room, area)
FROM (SELECT coalesce(monthname(date), '(Blank)') AS month_name,
             coalesce(nullif(room_type, ''), '(Blank)') AS room,
             coalesce(nullif(neighbourhood_group_cleansed, ''), '(Blank)') AS area,
             count(*) AS nights, avg(price) AS average_daily_price,
             avg(booked_flag) AS booking_rate, avg(available_flag) AS availability_rate,
             sum(revenue)::DECIMAL(22, 2) AS estimated_revenue
      FROM market_rows WHERE booked_flag IS NOT NULL GROUP BY ALL)
