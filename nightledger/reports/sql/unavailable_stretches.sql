-- uses: listing_days
SELECT r.listing_id, first_date, last_date, nights,
       b.date IS NOT NULL AND a.date IS NOT NULL AS open_both_ends
FROM (SELECT listing_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS nights
      FROM (SELECT *, date - row_number() OVER (PARTITION BY listing_id ORDER BY date)::INT AS run
            FROM listing_days WHERE booked_flag = 1)
      GROUP BY listing_id, run) r
LEFT JOIN listing_days b ON b.listing_id = r.listing_id AND b.date = first_date - 1
LEFT JOIN listing_days a ON a.listing_id = r.listing_id AND a.date = last_date + 1
