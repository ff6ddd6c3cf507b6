-- uses: priced_nights
SELECT *, estimated_revenue::DOUBLE / nullif(sum(estimated_revenue) OVER (PARTITION BY month_id), 0)
              AS revenue_share
FROM (SELECT month_id, price_source, count(*) AS nights, sum(booked_flag)::BIGINT AS booked_nights,
             sum(if(booked_flag = 1, coalesce(price, 0), 0))::DECIMAL(22, 2) AS estimated_revenue,
             sum(if(available IS NULL, coalesce(price, 0), 0))::DECIMAL(22, 2) AS assumed_revenue
      FROM priced_nights WHERE date IS NOT NULL GROUP BY ALL)
