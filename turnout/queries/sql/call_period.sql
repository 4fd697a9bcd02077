SELECT DATE '2022-06-18' AS first_day, DATE '2022-06-20' AS last_day
