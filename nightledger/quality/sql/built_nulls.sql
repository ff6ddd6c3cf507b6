-- The rows of each built table and the nulls in each of its columns.
-- uses: build_dim_date, build_dim_room_type, build_dim_location, build_dim_listing
-- uses: build_fact_availability
SELECT table_name, column_name, checked_rows, checked_rows - filled AS null_rows
FROM (UNPIVOT (
          SELECT 'dim_date' AS table_name, count(*) AS checked_rows, count(COLUMNS(*))
          FROM build_dim_date
          UNION ALL BY NAME
          SELECT 'dim_room_type' AS table_name, count(*) AS checked_rows, count(COLUMNS(*))
          FROM build_dim_room_type
          UNION ALL BY NAME
          SELECT 'dim_location' AS table_name, count(*) AS checked_rows, count(COLUMNS(*))
          FROM build_dim_location
          UNION ALL BY NAME
          SELECT 'dim_listing' AS table_name, count(*) AS checked_rows, count(COLUMNS(*))
          FROM build_dim_listing
          UNION ALL BY NAME
          SELECT 'fact_availability' AS table_name, count(*) AS checked_rows, count(COLUMNS(*))
          FROM build_fact_availability)
      ON COLUMNS(* EXCLUDE (table_name, checked_rows)) INTO NAME column_name VALUE filled)
