-- The default question: every measure by quarter, room type and group of neighbourhoods.
-- uses: market_rows, listing_rows
SELECT year(date)::INT AS year, quarter(date)::INT AS quarter, room_type,
       neighbourhood_group_cleansed, listing_count, count(*) AS nights,
       sum(available_flag)::BIGINT AS available_nights,
       sum(booked_flag)::BIGINT AS unavailable_nights, sum(booked_flag)::BIGINT AS booked_nights,
       avg(booked_flag) AS booking_rate, avg(available_flag) AS availability_rate,
       avg(price) AS average_daily_price, sum(revenue)::DECIMAL(22, 2) AS estimated_revenue,
       sum(revenue::DOUBLE / listing_count) AS revenue_per_listing, average_listing_price,
       average_review_score, total_reviews
FROM market_rows
JOIN (SELECT room_type, neighbourhood_group_cleansed, count(*) AS listing_count,
             avg(price) AS average_listing_price, avg(review_scores_rating) AS average_review_score,
             sum(reviews)::BIGINT AS total_reviews
      FROM listing_rows GROUP BY ALL) USING (room_type, neighbourhood_group_cleansed)
WHERE date IS NOT NULL
GROUP BY ALL
