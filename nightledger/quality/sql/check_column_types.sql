-- uses: build_dim_room_type, build_dim_location, build_dim_listing
SELECT table_name, row_key, column_name
FROM (UNPIVOT (
          SELECT 'dim_room_type' AS table_name, room_type_id::BIGINT AS row_key,
                 length(room_type) > 100 AS room_type
          FROM build_dim_room_type
          UNION ALL BY NAME
          SELECT 'dim_location' AS table_name, location_id AS row_key,
                 length(neighbourhood_cleansed) > 150 AS neighbourhood_cleansed,
                 length(neighbourhood_group_cleansed) > 150 AS neighbourhood_group_cleansed,
                 length(city) > 100 AS city, length(state) > 50 AS state,
                 length(zipcode) > 30 AS zipcode, length(country) > 100 AS country,
                 abs(latitude) >= 9999.9999995 AS latitude,
                 abs(longitude) >= 9999.9999995 AS longitude
          FROM build_dim_location
          UNION ALL BY NAME
          SELECT 'dim_listing' AS table_name, listing_id AS row_key,
                 length(host_name) > 255 AS host_name, length(property_type) > 100 AS property_type,
                 length(bed_type) > 100 AS bed_type,
                 accommodates NOT BETWEEN -32768 AND 32767 AS accommodates,
                 abs(bathrooms) >= 999.995 AS bathrooms, abs(bedrooms) >= 999.995 AS bedrooms,
                 abs(beds) >= 999.995 AS beds,
                 abs(review_scores_rating) >= 999.995 AS review_scores_rating,
                 abs(reviews_per_month) >= 999999.995 AS reviews_per_month
          FROM build_dim_listing)
      ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE too_large)
WHERE too_large
