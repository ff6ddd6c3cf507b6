-- Every night beside its listing, and one row without a night for a listing that has none.
-- uses: priced_nights, clean_listings
SELECT n.*, n.booked_flag * coalesce(n.price, 0) AS revenue, l.* EXCLUDE (price)
FROM priced_nights n FULL JOIN clean_listings l ON l.id = n.listing_id
