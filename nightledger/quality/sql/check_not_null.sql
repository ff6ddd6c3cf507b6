-- uses: built_nulls
SELECT * FROM built_nulls
WHERE table_name IN ('dim_date', 'dim_room_type', 'fact_availability')
   OR column_name IN ('listing_id', 'room_type_id', 'location_id')
