SELECT median(bathrooms) FILTER (NOT isnan(bathrooms)) AS bathrooms,
       median(bedrooms) FILTER (NOT isnan(bedrooms)) AS bedrooms,
       median(beds) FILTER (NOT isnan(beds)) AS beds,
       median(latitude) FILTER (NOT isnan(latitude)) AS latitude,
       median(longitude) FILTER (NOT isnan(longitude)) AS longitude
FROM listings
