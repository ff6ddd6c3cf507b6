-- uses: delivered_listing_records
SELECT * EXCLUDE (position) FROM delivered_listing_records
