-- uses: night_updates
SELECT month_id, floor((date - scraped_at::DATE) / 7)::INT AS lead_weeks,
       count(*) FILTER (available = 'f') AS pickups, count(*) FILTER (available = 't') AS releases,
       pickups - releases AS net_pickups
FROM (SELECT * FROM night_updates
      WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IN ('t', 'f')
      QUALIFY available <> lag(available)
                           OVER (PARTITION BY listing_id, date ORDER BY scraped_at, update_id))
GROUP BY 1, 2
