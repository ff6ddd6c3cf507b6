-- Each calendar update once, parsed.
-- uses: price_amounts, valid_dates
SELECT DISTINCT update_id, scraped_at, received_at, listing_id, day AS date, date_id, month_id,
       coalesce(available, 'f') AS available, amount AS price
FROM calendar_updates u
LEFT JOIN valid_dates d ON d.text = u.date
LEFT JOIN price_amounts p ON p.text = u.price
