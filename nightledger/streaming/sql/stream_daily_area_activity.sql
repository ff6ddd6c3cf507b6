-- uses: night_updates
SELECT scraped_at::DATE AS scrape_date,
       coalesce(neighbourhood_group_cleansed, 'Unknown') AS neighbourhood_group_cleansed,
       count(*) FILTER (NOT late) AS timely_updates,
       count(*) FILTER (NOT late AND available = 'f') AS booked_updates,
       avg(u.price) FILTER (NOT late) AS average_price, count(*) FILTER (late) AS late_updates
FROM (SELECT *, received_at > scraped_at + INTERVAL 72 HOURS AS late FROM night_updates) u
JOIN listings ON id = listing_id
GROUP BY 1, 2
