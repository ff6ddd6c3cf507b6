-- uses: priced_nights, build_dim_room_type, build_dim_location
SELECT count(DISTINCT date) AS dim_date_rows,
       (SELECT count(*) FROM build_dim_room_type) AS dim_room_type_rows,
       (SELECT count(*) FROM build_dim_location) AS dim_location_rows,
       (SELECT count(*) FROM listings) AS dim_listing_rows, count(*) AS fact_rows,
       min(date) AS min_date, max(date) AS max_date,
       count(*) FILTER (available NOT IN ('t', 'f')) AS invalid_flag_rows,
       count(*) - count(price) AS missing_price_rows
FROM priced_nights
