-- uses: price_amounts, valid_dates
SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM (SELECT 'listings' AS table_name, 'price' AS column_name, price AS raw_value FROM listings
      UNION ALL SELECT 'calendar', 'price', price FROM calendar
      UNION ALL SELECT 'calendar', 'date', date FROM calendar
      UNION ALL SELECT 'reviews', 'date', date FROM reviews)
LEFT JOIN price_amounts p ON p.text = raw_value
LEFT JOIN valid_dates d ON d.text = raw_value
WHERE raw_value IS NOT NULL AND if(column_name = 'price', amount IS NULL, day IS NULL)
GROUP BY ALL
