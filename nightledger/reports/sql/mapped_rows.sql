-- Market rows on the globe. Going through text rounds the digits that a coordinate shows.
-- uses: market_rows
SELECT * REPLACE (latitude::TEXT::DECIMAL(10, 6) AS latitude,
                  longitude::TEXT::DECIMAL(10, 6) AS longitude)
FROM market_rows
WHERE market_rows.latitude BETWEEN -90 AND 90 AND market_rows.longitude BETWEEN -180 AND 180
