SELECT *, actual_review_count - shown_reviews AS difference,
       CASE WHEN difference IS NULL THEN 'unknown_listing' WHEN difference = 0 THEN 'match'
            WHEN difference < 0 THEN 'fewer_delivered' ELSE 'more_delivered' END AS status
FROM (SELECT coalesce(l.id, r.listing_id) AS listing_id,
             if(l.id IS NULL, NULL, coalesce(number_of_reviews, 0))::BIGINT AS shown_reviews,
             count(r.id) AS actual_review_count, count(DISTINCT r.id) AS distinct_reviews
      FROM listings l FULL JOIN reviews r ON r.listing_id = l.id
      GROUP BY 1, 2)
WHERE listing_id IS NOT NULL
