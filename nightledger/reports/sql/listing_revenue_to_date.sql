-- uses: priced_nights
SELECT id AS listing_id, m.month_id,
       (sum(revenue) FILTER (t.month_id = m.month_id))::DECIMAL(22, 2) AS revenue_mtd,
       (sum(revenue) FILTER ((t.month_id % 100 - 1) // 3 = (m.month_id % 100 - 1) // 3))
           ::DECIMAL(22, 2) AS revenue_qtd,
       sum(revenue)::DECIMAL(22, 2) AS revenue_ytd
FROM listings
JOIN (SELECT DISTINCT month_id FROM priced_nights) m ON m.month_id IS NOT NULL
LEFT JOIN (SELECT listing_id, month_id, sum(booked_flag * coalesce(price, 0)) AS revenue
           FROM priced_nights GROUP BY ALL) t
       ON t.listing_id = id AND t.month_id // 100 = m.month_id // 100 AND t.month_id <= m.month_id
GROUP BY ALL
