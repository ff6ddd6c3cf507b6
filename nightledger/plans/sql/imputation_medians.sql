-- uses: asked_nights, median_price
SELECT column_name, count(value) AS known_values, count(id) - count(value) AS missing_values,
       median(value) AS median_value
FROM (SELECT column_name, id,
             CASE column_name WHEN 'bathrooms' THEN bathrooms WHEN 'bedrooms' THEN bedrooms
                  WHEN 'beds' THEN beds WHEN 'latitude' THEN latitude ELSE longitude END AS given,
             if(isnan(given), NULL, given) AS value
      FROM unnest(['bathrooms', 'bedrooms', 'beds', 'latitude', 'longitude']) names(column_name)
      LEFT JOIN listings ON true)
GROUP BY column_name
UNION ALL
SELECT 'night_price', count(coalesce(own_price, listing_price)),
       count(*) - count(coalesce(own_price, listing_price)),
       (SELECT amount::DOUBLE FROM median_price)
FROM asked_nights
