-- uses: delivered_records
SELECT file_id, file_path, f.kind, count(position) FILTER (position > 1) AS records,
       count(*) FILTER (len(fields) <> len(header)) AS ragged_records,
       coalesce(array_to_string(list_sort(list_filter(
           any_value(needed), lambda name: NOT list_contains(coalesce(any_value(header), []), name)
       )), ','), '') AS absent_columns,
       coalesce(sum(len(list_filter(needed, lambda n: cells[list_position(header, n)] IS NULL)))
                    FILTER (position > 1), 0)::BIGINT AS missing_values
FROM (SELECT *, CASE kind
          WHEN 'calendar' THEN ['listing_id', 'date', 'available', 'price']
          WHEN 'reviews' THEN ['listing_id', 'id', 'date']
          WHEN 'listings' THEN [
              'id', 'name', 'host_id', 'host_name', 'property_type', 'room_type', 'accommodates',
              'bathrooms', 'bedrooms', 'beds', 'bed_type', 'price', 'minimum_nights',
              'maximum_nights', 'number_of_reviews', 'review_scores_rating', 'reviews_per_month',
              'neighbourhood_cleansed', 'neighbourhood_group_cleansed', 'city', 'state', 'zipcode',
              'country', 'latitude', 'longitude']
          ELSE [] END AS needed
      FROM raw_files) f
LEFT JOIN delivered_records USING (file_id)
GROUP BY file_id, file_path, f.kind
