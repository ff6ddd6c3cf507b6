-- uses: priced_nights
PIVOT (SELECT isodow(date)::INT AS day_of_week, dayname(date) AS day_name,
              lower(monthname(date)) AS month_name, booked_flag
       FROM priced_nights WHERE date IS NOT NULL)
ON month_name IN ('january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                  'september', 'october', 'november', 'december')
USING sum(booked_flag)::BIGINT
