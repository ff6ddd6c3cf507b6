-- uses: market_rows
SELECT row_number() OVER (ORDER BY avg(price) DESC, neighbourhood_cleansed)::INT AS price_rank,
       neighbourhood_cleansed, avg(price) AS average_daily_price
FROM market_rows WHERE known AND price IS NOT NULL
GROUP BY neighbourhood_cleansed
QUALIFY price_rank <= 10
