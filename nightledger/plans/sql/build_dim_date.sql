-- uses: valid_dates
SELECT d.date_id, d.day AS date, year(d.day)::SMALLINT AS year, quarter(d.day)::SMALLINT AS quarter,
       month(d.day)::SMALLINT AS month, monthname(d.day) AS month_name, day(d.day)::SMALLINT AS day,
       isodow(d.day)::SMALLINT AS day_of_week, dayname(d.day) AS day_name,
       week(d.day)::SMALLINT AS week_of_year, (isodow(d.day) > 5)::SMALLINT AS is_weekend
FROM valid_dates d
WHERE text IN (SELECT date FROM calendar)
