-- uses: market_rows
WITH monthly AS (
    SELECT neighbourhood_group_cleansed AS area, month_id, year(date) * 12 + month(date) AS months,
           sum(revenue)::DECIMAL(22, 2) AS revenue
    FROM market_rows WHERE known AND date IS NOT NULL GROUP BY ALL)
SELECT m.area AS neighbourhood_group_cleansed, m.month_id, m.revenue AS estimated_revenue,
       p.revenue AS previous_revenue, m.revenue::DOUBLE / nullif(p.revenue, 0) AS growth_ratio,
       m.revenue::DOUBLE / nullif(sum(m.revenue) OVER (PARTITION BY m.month_id), 0) AS market_share
FROM monthly m LEFT JOIN monthly p ON p.area = m.area AND p.months = m.months - 1
