-- uses: priced_nights
SELECT coalesce(month_id, 0) AS month_id, outcome, count(*) AS row_count,
       (sum(booked_flag) FILTER (outcome = 'accepted'))::BIGINT AS booked_nights,
       (sum(booked_flag * price) FILTER (outcome = 'accepted'))::DECIMAL(22, 2) AS estimated_revenue
FROM (SELECT *, CASE WHEN date IS NULL THEN 'bad_date' WHEN NOT known THEN 'unknown_listing'
                     WHEN available NOT IN ('t', 'f') THEN 'bad_flag'
                     WHEN price_source NOT IN ('own', 'listing') THEN 'no_price'
                     ELSE 'accepted' END AS outcome
      FROM priced_nights)
GROUP BY 1, 2
