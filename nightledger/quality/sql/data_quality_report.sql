-- uses: built_nulls, build_dim_date, build_fact_availability
SELECT DISTINCT table_name, '*' AS column_name, 'row_count' AS metric,
       checked_rows::DOUBLE AS number_value, NULL::DATE AS date_value
FROM built_nulls
UNION ALL
SELECT table_name, column_name, 'null_count', null_rows, NULL
FROM built_nulls
WHERE column_name IN ('date_id', 'date', 'listing_id', 'listing_name', 'room_type_id', 'room_type',
                      'location_id', 'price', 'neighbourhood_cleansed', 'city', 'available_flag',
                      'booked_flag')
UNION ALL
SELECT 'fact_availability', 'price', unnest(['min', 'max', 'avg']),
       unnest([min(price)::DOUBLE, max(price)::DOUBLE, avg(price)]), NULL
FROM build_fact_availability
UNION ALL
SELECT 'dim_date', 'date', unnest(['min', 'max']), NULL, unnest([min(date), max(date)])
FROM build_dim_date
