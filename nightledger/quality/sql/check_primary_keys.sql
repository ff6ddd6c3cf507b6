-- uses: build_dim_date, build_dim_room_type, build_dim_location, build_dim_listing
-- uses: build_fact_availability
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS checked_rows,
       coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) FILTER (copies > 1) AS repeated_keys,
       coalesce(sum(copies) FILTER (key IS NOT NULL AND copies > 1), 0)::BIGINT AS repeated_rows
FROM unnest(['dim_date', 'dim_room_type', 'dim_location', 'dim_listing', 'fact_availability'])
     names(table_name)
LEFT JOIN (SELECT table_name, key, count(*) AS copies
           FROM (SELECT 'dim_date' AS table_name, date_id::TEXT AS key FROM build_dim_date
                 UNION ALL SELECT 'dim_room_type', room_type_id::TEXT FROM build_dim_room_type
                 UNION ALL SELECT 'dim_location', location_id::TEXT FROM build_dim_location
                 UNION ALL SELECT 'dim_listing', listing_id::TEXT FROM build_dim_listing
                 UNION ALL SELECT 'fact_availability', listing_id || '/' || date_id
                           FROM build_fact_availability)
           GROUP BY ALL) USING (table_name)
GROUP BY table_name
