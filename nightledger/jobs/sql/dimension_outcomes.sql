-- What a quarantining load makes of each dimension record. Empty text is null in a CSV file.
-- uses: check_column_types, build_dim_date, build_dim_room_type, build_dim_location
-- uses: build_dim_listing
WITH misfits AS (SELECT DISTINCT table_name, row_key, true AS misfit FROM check_column_types),
parents AS (
    SELECT table_name, row_key,
           CASE WHEN misfit THEN 'bad_type' WHEN blank THEN 'null_value'
                ELSE 'loaded' END AS outcome
    FROM (SELECT 'dim_date' AS table_name, date_id AS row_key, false AS blank FROM build_dim_date
          UNION ALL SELECT 'dim_room_type', room_type_id, room_type = '' FROM build_dim_room_type
          UNION ALL SELECT 'dim_location', location_id, false FROM build_dim_location)
    LEFT JOIN misfits USING (table_name, row_key))
SELECT * FROM parents
UNION ALL
SELECT 'dim_listing', listing_id,
       CASE WHEN misfit THEN 'bad_type'
            WHEN r.outcome <> 'loaded' OR p.outcome <> 'loaded' THEN 'no_parent' ELSE 'loaded' END
FROM build_dim_listing
JOIN parents r ON r.table_name = 'dim_room_type' AND r.row_key = room_type_id
JOIN parents p ON p.table_name = 'dim_location' AND p.row_key = location_id
LEFT JOIN misfits m ON m.table_name = 'dim_listing' AND m.row_key = listing_id
