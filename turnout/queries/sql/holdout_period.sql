SELECT DATE '2022-01-01' AS first_day, DATE '2022-06-01' AS last_day
