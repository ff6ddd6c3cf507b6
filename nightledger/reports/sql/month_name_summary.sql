-- uses: priced_nights
SELECT month(date)::INT AS month, monthname(date) AS month_name, avg(booked_flag) AS booking_rate,
       avg(available_flag) AS availability_rate,
       sum(booked_flag * coalesce(price, 0))::DECIMAL(22, 2) AS estimated_revenue
FROM priced_nights WHERE date IS NOT NULL GROUP BY ALL
