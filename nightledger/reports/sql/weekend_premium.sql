-- uses: market_rows
SELECT neighbourhood_group_cleansed, room_type, count(*) AS listing_count,
       avg(weekend) AS weekend_price, avg(other) AS weekday_price,
       median(weekend / other) AS median_ratio
FROM (SELECT id, neighbourhood_group_cleansed, room_type,
             avg(own_price) FILTER (isodow(date) > 5) AS weekend,
             avg(own_price) FILTER (isodow(date) <= 5) AS other
      FROM market_rows WHERE known AND own_price > 0 GROUP BY ALL)
WHERE weekend IS NOT NULL AND other IS NOT NULL
GROUP BY ALL
