-- uses: priced_nights
SELECT date, count(*) AS nights, avg(booked_flag) AS booking_rate,
       sum(booked_flag * coalesce(price, 0))::DECIMAL(22, 2) AS estimated_revenue
FROM priced_nights WHERE date IS NOT NULL GROUP BY date
