-- Every distinct price text with its readable amount.
SELECT text,
       CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN try_cast(digits AS DECIMAL(12, 2)) END AS amount
FROM (SELECT price AS text, trim(regexp_replace(price, '[$,]', '', 'g'), ' ') AS digits
      FROM (SELECT price FROM listings UNION SELECT price FROM calendar
            UNION SELECT price FROM listing_updates UNION SELECT price FROM calendar_updates))
