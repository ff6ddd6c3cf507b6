-- uses: last_delivered_listings as listings, scan_calendar_csv as calendar
-- uses: scan_reviews_csv as reviews, data_quality_report
SELECT * FROM data_quality_report
