-- uses: clean_listings
SELECT id AS listing_id, room_type, price, review_scores_rating FROM clean_listings
