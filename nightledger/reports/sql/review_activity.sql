-- uses: valid_dates
SELECT *, sum(new_listings) OVER (PARTITION BY neighbourhood_group_cleansed ORDER BY month_id)
              ::BIGINT AS listings_so_far
FROM (SELECT area AS neighbourhood_group_cleansed, month_id, count(*) AS review_count,
             count(DISTINCT listing_id) AS reviewed_listings,
             count(DISTINCT listing_id) FILTER (month_id = first_month) AS new_listings
      FROM (SELECT coalesce(neighbourhood_group_cleansed, 'Unknown') AS area, month_id, listing_id,
                   min(month_id) OVER (PARTITION BY listing_id) AS first_month
            FROM reviews r JOIN listings l ON l.id = listing_id JOIN valid_dates ON text = date
            WHERE r.id IS NOT NULL)
      GROUP BY ALL)
