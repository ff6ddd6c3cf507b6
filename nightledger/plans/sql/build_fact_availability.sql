-- uses: priced_nights
SELECT listing_id, date_id, available_flag, booked_flag, price,
       (booked_flag * price)::DECIMAL(12, 2) AS estimated_revenue
FROM priced_nights
