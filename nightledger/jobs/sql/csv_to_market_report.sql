-- uses: last_delivered_listings as listings, scan_calendar_csv as calendar
-- uses: scan_reviews_csv as reviews, clean_listings, dimension_outcomes, fact_outcomes
SELECT date_id // 10000 AS year, date_id // 100 % 100 AS month, room_type, count(*) AS nights,
       sum(booked_flag)::BIGINT AS booked_nights, avg(booked_flag) AS booking_rate,
       avg(price) AS average_daily_price,
       sum(f.estimated_revenue)::DECIMAL(22, 2) AS estimated_revenue, listing_count,
       sum(f.estimated_revenue)::DOUBLE / listing_count AS revenue_per_listing
FROM fact_outcomes f
JOIN (SELECT id, room_type, count(*) OVER (PARTITION BY room_type) AS listing_count
      FROM clean_listings JOIN dimension_outcomes ON row_key = id
      WHERE table_name = 'dim_listing' AND outcome = 'loaded') ON id = listing_id
WHERE outcome = 'loaded'
GROUP BY 1, 2, room_type, listing_count
