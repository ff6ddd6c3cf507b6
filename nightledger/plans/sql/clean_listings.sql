-- uses: price_amounts, median_price, listing_medians
SELECT l.id,
       coalesce(l.name, 'Unknown listing') AS name,
       coalesce(l.host_id, 0) AS host_id,
       coalesce(l.host_name, 'Unknown host') AS host_name,
       coalesce(l.property_type, 'Unknown') AS property_type,
       coalesce(l.room_type, 'Unknown') AS room_type,
       coalesce(l.accommodates, 0) AS accommodates,
       if(NOT isnan(l.bathrooms), l.bathrooms, m.bathrooms) AS bathrooms,
       if(NOT isnan(l.bedrooms), l.bedrooms, m.bedrooms) AS bedrooms,
       if(NOT isnan(l.beds), l.beds, m.beds) AS beds,
       coalesce(l.bed_type, 'Unknown') AS bed_type,
       coalesce(p.amount, (SELECT amount FROM median_price)) AS price,
       coalesce(l.minimum_nights, 0) AS minimum_nights,
       coalesce(l.maximum_nights, 0) AS maximum_nights,
       coalesce(l.number_of_reviews, 0) AS number_of_reviews,
       if(NOT isnan(l.review_scores_rating), l.review_scores_rating, 0) AS review_scores_rating,
       if(NOT isnan(l.reviews_per_month), l.reviews_per_month, 0) AS reviews_per_month,
       coalesce(l.neighbourhood_cleansed, 'Unknown') AS neighbourhood_cleansed,
       coalesce(l.neighbourhood_group_cleansed, 'Unknown') AS neighbourhood_group_cleansed,
       coalesce(l.city, 'Port Averil') AS city,
       coalesce(l.state, 'WA') AS state,
       coalesce(l.zipcode, 'Unknown') AS zipcode,
       coalesce(l.country, 'United States') AS country,
       if(NOT isnan(l.latitude), l.latitude, m.latitude) AS latitude,
       if(NOT isnan(l.longitude), l.longitude, m.longitude) AS longitude
FROM listings l
LEFT JOIN price_amounts p ON p.text = l.price
LEFT JOIN listing_medians m ON true
