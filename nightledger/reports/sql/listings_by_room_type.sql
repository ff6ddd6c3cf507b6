SELECT coalesce(room_type, 'Unknown') AS room_type, count(*) AS listing_count,
       count(*) / (SELECT count(*) FROM listings) AS listing_share
FROM listings GROUP BY 1
