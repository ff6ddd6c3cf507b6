-- uses: priced_nights
SELECT isodow(date)::INT AS day_of_week, dayname(date) AS day_name,
       sum(booked_flag)::BIGINT AS booked_nights,
       sum(booked_flag * coalesce(price, 0))::DECIMAL(22, 2) AS estimated_revenue
FROM priced_nights WHERE date IS NOT NULL GROUP BY ALL
