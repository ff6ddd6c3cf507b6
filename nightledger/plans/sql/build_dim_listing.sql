-- uses: clean_listings, build_dim_room_type, build_dim_location, review_summary
SELECT l.id AS listing_id, name AS listing_name, host_id, host_name, property_type, room_type_id,
       location_id, accommodates, bathrooms, bedrooms, beds, bed_type, price, minimum_nights,
       maximum_nights, number_of_reviews,
       coalesce(actual_review_count, 0)::INT AS actual_review_count, first_review_date,
       last_review_date, review_scores_rating, reviews_per_month
FROM clean_listings l
JOIN build_dim_room_type USING (room_type)
JOIN build_dim_location p
  ON l.neighbourhood_cleansed = p.neighbourhood_cleansed
 AND l.neighbourhood_group_cleansed = p.neighbourhood_group_cleansed
 AND l.city = p.city AND l.state = p.state AND l.zipcode = p.zipcode AND l.country = p.country
 AND l.latitude IS NOT DISTINCT FROM p.latitude AND l.longitude IS NOT DISTINCT FROM p.longitude
LEFT JOIN review_summary r ON r.listing_id = l.id
