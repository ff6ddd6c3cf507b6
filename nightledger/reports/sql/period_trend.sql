-- uses: priced_nights
SELECT grain, date_trunc(grain, date)::DATE AS period_start, avg(price) AS average_daily_price,
       sum(available_flag)::BIGINT AS available_nights,
       sum(booked_flag)::BIGINT AS unavailable_nights,
       sum(booked_flag * coalesce(price, 0))::DECIMAL(22, 2) AS estimated_revenue
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain
      FROM priced_nights WHERE date IS NOT NULL)
GROUP BY ALL
