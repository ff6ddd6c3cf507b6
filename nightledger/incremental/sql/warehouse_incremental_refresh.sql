-- uses: listing_upsert, listing_medians, median_price, price_amounts, review_summary
-- uses: build_dim_room_type, build_dim_location, fact_upsert
WITH records AS (
    SELECT id, coalesce(room_type, 'Unknown') AS room_type,
           coalesce(p.amount, (SELECT amount FROM median_price)) AS price,
           row(coalesce(neighbourhood_group_cleansed, 'Unknown'),
               coalesce(neighbourhood_cleansed, 'Unknown'), coalesce(zipcode, 'Unknown'),
               coalesce(city, 'Port Averil'), coalesce(state, 'WA'),
               coalesce(country, 'United States'),
               if(NOT isnan(u.latitude), u.latitude, m.latitude),
               if(NOT isnan(u.longitude), u.longitude, m.longitude)) AS place
    FROM listing_upsert u
    LEFT JOIN price_amounts p ON p.text = u.price
    LEFT JOIN listing_medians m ON true),
old_places AS (
    SELECT location_id AS old_id,
           row(neighbourhood_group_cleansed, neighbourhood_cleansed, zipcode, city, state, country,
               latitude, longitude) AS place
    FROM build_dim_location),
places AS (
    SELECT row_number() OVER (ORDER BY min(old_id) NULLS LAST, place)::INT AS location_id, place
    FROM (SELECT * FROM old_places UNION ALL SELECT NULL, place FROM records) GROUP BY place),
rooms AS (
    SELECT row_number() OVER (ORDER BY min(old_id) NULLS LAST, room_type)::INT AS room_type_id,
           room_type
    FROM (SELECT room_type_id AS old_id, room_type FROM build_dim_room_type
          UNION ALL SELECT NULL, room_type FROM records) GROUP BY room_type)
SELECT id AS listing_id, room_type_id, location_id, room_type,
       place[1] AS neighbourhood_group_cleansed, price,
       coalesce(actual_review_count, 0)::INT AS actual_review_count,
       coalesce(n.nights, 0) AS nights, last_date,
       coalesce(revenue, 0)::DECIMAL(22, 2) AS estimated_revenue
FROM records
JOIN rooms USING (room_type)
JOIN places USING (place)
LEFT JOIN review_summary r ON r.listing_id = id
LEFT JOIN (SELECT listing_id, count(*) AS nights, sum(estimated_revenue) AS revenue,
                  strptime(max(date_id)::TEXT, '%Y%m%d')::DATE AS last_date
           FROM fact_upsert WHERE date_id IS NOT NULL GROUP BY listing_id) n ON n.listing_id = id
