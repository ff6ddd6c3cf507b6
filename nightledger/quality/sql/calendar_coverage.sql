-- uses: asked_nights
SELECT id AS listing_id, min(date) AS first_date, max(date) AS last_date,
       count(date) AS covered_days, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
       coalesce(max(date) - min(date) + 1 - count(date), 0) AS missing_days,
       coalesce(max(gap), 0) AS longest_gap_days
FROM listings
LEFT JOIN (SELECT listing_id, date, count(*) AS copies,
                  date - lag(date) OVER (PARTITION BY listing_id ORDER BY date) - 1 AS gap
           FROM asked_nights WHERE date IS NOT NULL GROUP BY listing_id, date) ON listing_id = id
GROUP BY id
