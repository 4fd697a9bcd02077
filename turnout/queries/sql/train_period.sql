SELECT DATE '2020-01-01' AS first_day, DATE '2022-01-01' AS last_day
