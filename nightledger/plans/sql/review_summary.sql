-- uses: valid_dates
SELECT listing_id, count(id) AS actual_review_count, min(day) AS first_review_date,
       max(day) AS last_review_date
FROM reviews LEFT JOIN valid_dates ON text = date
WHERE listing_id IS NOT NULL
GROUP BY listing_id
