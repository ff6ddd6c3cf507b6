-- uses: build_dim_date, build_dim_room_type, build_dim_location, build_dim_listing
-- uses: build_fact_availability
SELECT child_table, column_name, parent_table, count(key) AS checked_rows,
       count(key) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT key) FILTER (NOT found) AS orphan_keys
FROM (VALUES ('dim_listing', 'room_type_id', 'dim_room_type'),
             ('dim_listing', 'location_id', 'dim_location'),
             ('fact_availability', 'listing_id', 'dim_listing'),
             ('fact_availability', 'date_id', 'dim_date'))
     links(child_table, column_name, parent_table)
LEFT JOIN (SELECT 'room_type_id' AS column_name, room_type_id AS key,
                  room_type_id IN (SELECT room_type_id FROM build_dim_room_type) AS found
           FROM build_dim_listing
           UNION ALL
           SELECT 'location_id', location_id,
                  location_id IN (SELECT location_id FROM build_dim_location)
           FROM build_dim_listing
           UNION ALL
           SELECT 'listing_id', listing_id, listing_id IN (SELECT listing_id FROM build_dim_listing)
           FROM build_fact_availability
           UNION ALL
           SELECT 'date_id', date_id, date_id IN (SELECT date_id FROM build_dim_date)
           FROM build_fact_availability) USING (column_name)
GROUP BY ALL
