-- uses: priced_nights, clean_listings
SELECT listing_id, date, monthname(date) AS month_name, dayname(date) AS day_name,
       (isodow(date) > 5)::SMALLINT AS is_weekend, host_id, property_type, room_type,
       neighbourhood_group_cleansed, neighbourhood_cleansed, zipcode, available_flag, booked_flag,
       n.price, (booked_flag * n.price)::DECIMAL(12, 2) AS estimated_revenue
FROM priced_nights n LEFT JOIN clean_listings ON id = listing_id
