-- uses: daily_trend
SELECT date, estimated_revenue,
       sum(estimated_revenue) OVER (PARTITION BY year(date), month(date) ORDER BY date)
           ::DECIMAL(22, 2) AS revenue_mtd,
       sum(estimated_revenue) OVER (PARTITION BY year(date), quarter(date) ORDER BY date)
           ::DECIMAL(22, 2) AS revenue_qtd,
       sum(estimated_revenue) OVER (PARTITION BY year(date) ORDER BY date)
           ::DECIMAL(22, 2) AS revenue_ytd
FROM daily_trend
