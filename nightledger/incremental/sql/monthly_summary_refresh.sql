-- uses: fact_upsert, market_rows, clean_listings
SELECT *
FROM (SELECT date_id // 100 AS month_id, room_type, count(*) AS nights,
             sum(booked_flag)::BIGINT AS booked_nights, avg(booked_flag) AS booking_rate,
             sum(f.estimated_revenue)::DECIMAL(22, 2) AS estimated_revenue
      FROM fact_upsert f JOIN clean_listings ON id = listing_id
      WHERE date_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT month_id, room_type, sum(revenue)::DECIMAL(22, 2) AS revenue_before
           FROM market_rows GROUP BY ALL) USING (month_id, room_type)
