-- Calendar rows with their own amount and their listing's, before any median.
-- uses: price_amounts, valid_dates
SELECT c.listing_id, l.id IS NOT NULL AS known, d.day AS date, d.date_id, d.month_id, c.available,
       own.amount AS own_price, asked.amount AS listing_price
FROM calendar c
LEFT JOIN listings l ON l.id = c.listing_id
LEFT JOIN valid_dates d ON d.text = c.date
LEFT JOIN price_amounts own ON own.text = c.price
LEFT JOIN price_amounts asked ON asked.text = l.price
