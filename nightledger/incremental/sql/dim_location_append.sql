-- uses: build_dim_location, listing_medians
SELECT *, false AS is_new FROM build_dim_location
UNION ALL
SELECT ((SELECT count(*) FROM build_dim_location)
        + row_number() OVER (ORDER BY area, neighbourhood, zipcode, city, state, country, latitude,
                                      longitude))::INT, *, true
FROM (SELECT coalesce(neighbourhood_cleansed, 'Unknown') AS neighbourhood,
             coalesce(neighbourhood_group_cleansed, 'Unknown') AS area,
             coalesce(city, 'Port Averil') AS city, coalesce(state, 'WA') AS state,
             coalesce(zipcode, 'Unknown') AS zipcode, coalesce(country, 'United States') AS country,
             if(NOT isnan(u.latitude), u.latitude, m.latitude) AS latitude,
             if(NOT isnan(u.longitude), u.longitude, m.longitude) AS longitude
      FROM listing_updates u LEFT JOIN listing_medians m ON true
      EXCEPT
      SELECT * EXCLUDE (location_id) FROM build_dim_location)
