-- uses: clean_listings
SELECT row_number() OVER (ORDER BY neighbourhood_group_cleansed, neighbourhood_cleansed, zipcode,
                                   city, state, country, latitude, longitude)::INT AS location_id, *
FROM (SELECT DISTINCT neighbourhood_cleansed, neighbourhood_group_cleansed, city, state, zipcode,
                      country, latitude, longitude
      FROM clean_listings)
