-- uses: listing_distances, listing_rows
SELECT a.id AS listing_id, a.own_price AS price, count(b.id) AS neighbour_count,
       avg(b.own_price) AS neighbour_price, a.own_price::DOUBLE / avg(b.own_price) AS price_ratio
FROM listing_distances
JOIN listing_rows a ON a.id = here AND a.own_price > 0
LEFT JOIN listing_rows b
       ON b.id = there AND b.id <> a.id AND b.room_type = a.room_type AND b.own_price > 0
WHERE metres <= 250
GROUP BY a.id, a.own_price
