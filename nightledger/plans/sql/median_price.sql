-- uses: asked_nights
SELECT (round(median((coalesce(own_price, listing_price) * 100)::BIGINT))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS amount
FROM asked_nights
