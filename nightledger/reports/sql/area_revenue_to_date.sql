-- uses: market_rows, build_dim_date
SELECT a.area AS neighbourhood_group_cleansed, d.date,
       (sum(revenue) FILTER (month(t.date) = d.month))::DECIMAL(22, 2) AS revenue_mtd,
       (sum(revenue) FILTER (quarter(t.date) = d.quarter))::DECIMAL(22, 2) AS revenue_qtd,
       sum(revenue)::DECIMAL(22, 2) AS revenue_ytd
FROM (SELECT DISTINCT neighbourhood_group_cleansed AS area FROM market_rows) a
JOIN build_dim_date d ON a.area IS NOT NULL
LEFT JOIN (SELECT neighbourhood_group_cleansed AS area, date, sum(revenue) AS revenue
           FROM market_rows GROUP BY ALL) t
       ON t.area = a.area AND year(t.date) = d.year AND t.date <= d.date
GROUP BY ALL
