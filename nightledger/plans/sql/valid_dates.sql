-- Every distinct valid date text with its day.
SELECT text, day, strftime(day, '%Y%m%d')::INT AS date_id, strftime(day, '%Y%m')::INT AS month_id
FROM (SELECT date AS text, try_strptime(date, '%Y-%m-%d')::DATE AS day
      FROM (SELECT date FROM calendar UNION SELECT date FROM reviews
            UNION SELECT date FROM calendar_updates))
WHERE day IS NOT NULL AND regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
