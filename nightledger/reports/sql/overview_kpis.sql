-- uses: priced_nights, listing_rows
SELECT (SELECT count(*) FROM listings) AS listing_count,
       sum(available_flag)::BIGINT AS available_nights,
       sum(booked_flag)::BIGINT AS unavailable_nights, avg(booked_flag) AS booking_rate,
       avg(available_flag) AS availability_rate, avg(price) AS average_daily_price,
       sum(booked_flag * coalesce(price, 0))::DECIMAL(22, 2) AS estimated_revenue,
       estimated_revenue::DOUBLE / (SELECT nullif(count(*), 0) FROM listings)
           AS revenue_per_listing,
       (SELECT avg(price) FROM listing_rows) AS average_listing_price,
       (SELECT avg(review_scores_rating) FROM listing_rows) AS average_review_score,
       (SELECT sum(reviews)::BIGINT FROM listing_rows) AS total_reviews
FROM priced_nights
