-- uses: market_rows
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, listing_id)::INT AS revenue_rank, listing_id,
       name AS listing_name, room_type, sum(booked_flag)::BIGINT AS booked_nights,
       sum(revenue)::DECIMAL(22, 2) AS estimated_revenue
FROM market_rows WHERE known
GROUP BY listing_id, name, room_type
QUALIFY revenue_rank <= 10
