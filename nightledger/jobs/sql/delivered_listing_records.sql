-- uses: delivered_records
SELECT file_id, position,
       try_cast(cells[list_position(header, 'id')] AS BIGINT) AS id,
       cells[list_position(header, 'name')] AS name,
       try_cast(cells[list_position(header, 'host_id')] AS BIGINT) AS host_id,
       cells[list_position(header, 'host_name')] AS host_name,
       cells[list_position(header, 'property_type')] AS property_type,
       cells[list_position(header, 'room_type')] AS room_type,
       try_cast(cells[list_position(header, 'accommodates')] AS INT) AS accommodates,
       try_cast(cells[list_position(header, 'bathrooms')] AS DOUBLE) AS bathrooms,
       try_cast(cells[list_position(header, 'bedrooms')] AS DOUBLE) AS bedrooms,
       try_cast(cells[list_position(header, 'beds')] AS DOUBLE) AS beds,
       cells[list_position(header, 'bed_type')] AS bed_type,
       cells[list_position(header, 'price')] AS price,
       try_cast(cells[list_position(header, 'minimum_nights')] AS INT) AS minimum_nights,
       try_cast(cells[list_position(header, 'maximum_nights')] AS INT) AS maximum_nights,
       try_cast(cells[list_position(header, 'number_of_reviews')] AS INT) AS number_of_reviews,
       try_cast(cells[list_position(header, 'review_scores_rating')] AS DOUBLE)
           AS review_scores_rating,
       try_cast(cells[list_position(header, 'reviews_per_month')] AS DOUBLE) AS reviews_per_month,
       cells[list_position(header, 'neighbourhood_cleansed')] AS neighbourhood_cleansed,
       cells[list_position(header, 'neighbourhood_group_cleansed')] AS neighbourhood_group_cleansed,
       cells[list_position(header, 'city')] AS city,
       cells[list_position(header, 'state')] AS state,
       cells[list_position(header, 'zipcode')] AS zipcode,
       cells[list_position(header, 'country')] AS country,
       try_cast(cells[list_position(header, 'latitude')] AS DOUBLE) AS latitude,
       try_cast(cells[list_position(header, 'longitude')] AS DOUBLE) AS longitude
FROM delivered_records
WHERE kind = 'listings' AND position > 1
