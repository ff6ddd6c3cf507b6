-- uses: market_rows
SELECT neighbourhood_group_cleansed,
       row_number() OVER (area ORDER BY sum(revenue) DESC, listing_id)::INT AS revenue_rank,
       listing_id, sum(revenue)::DECIMAL(22, 2) AS estimated_revenue,
       sum(revenue)::DOUBLE / nullif(sum(sum(revenue)) OVER area, 0) AS revenue_share
FROM market_rows WHERE known
GROUP BY neighbourhood_group_cleansed, listing_id
WINDOW area AS (PARTITION BY neighbourhood_group_cleansed)
QUALIFY revenue_rank <= 10
