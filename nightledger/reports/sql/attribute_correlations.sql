-- uses: listing_rows
WITH pairs AS (
    SELECT *, unnest(['price', 'booking_rate']) AS target
    FROM unnest(['accommodates', 'bathrooms', 'bedrooms', 'beds', 'minimum_nights',
                 'number_of_reviews', 'review_scores_rating']) names(attribute)),
observed AS (
    SELECT attribute, target,
           CASE attribute WHEN 'accommodates' THEN l.accommodates WHEN 'bathrooms' THEN l.bathrooms
                WHEN 'bedrooms' THEN l.bedrooms WHEN 'beds' THEN l.beds
                WHEN 'minimum_nights' THEN l.minimum_nights
                WHEN 'number_of_reviews' THEN l.number_of_reviews
                ELSE l.review_scores_rating END AS x,
           if(target = 'price', own_price::DOUBLE, booked / nights) AS y
    FROM listings l JOIN listing_rows USING (id) JOIN pairs ON true),
ranked AS (
    SELECT attribute, target,
           rank() OVER (pair ORDER BY x)
               + (count(*) OVER (PARTITION BY attribute, target, x) - 1) / 2 AS x_rank,
           rank() OVER (pair ORDER BY y)
               + (count(*) OVER (PARTITION BY attribute, target, y) - 1) / 2 AS y_rank
    FROM observed WHERE NOT isnan(x) AND y IS NOT NULL
    WINDOW pair AS (PARTITION BY attribute, target))
SELECT attribute, target, count(x_rank) AS listing_count,
       nullif(corr(x_rank, y_rank), 'NaN'::DOUBLE) AS spearman
FROM pairs LEFT JOIN ranked USING (attribute, target)
GROUP BY ALL
