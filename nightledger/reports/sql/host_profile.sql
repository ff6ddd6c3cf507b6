-- uses: listing_rows
SELECT host_id, count(*) AS listing_count, avg(price) AS average_listing_price,
       avg(review_scores_rating) AS average_review_score, sum(reviews)::BIGINT AS total_reviews,
       sum(booked) / sum(nights) AS booking_rate
FROM listing_rows GROUP BY ALL
