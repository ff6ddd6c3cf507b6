-- uses: market_rows
SELECT neighbourhood_group_cleansed, room_type, count(*) AS nights,
       quantile_cont(price::DOUBLE, 0.1) AS p10, quantile_cont(price::DOUBLE, 0.25) AS p25,
       quantile_cont(price::DOUBLE, 0.5) AS p50, quantile_cont(price::DOUBLE, 0.75) AS p75,
       quantile_cont(price::DOUBLE, 0.9) AS p90
FROM market_rows WHERE known AND price IS NOT NULL GROUP BY ALL
