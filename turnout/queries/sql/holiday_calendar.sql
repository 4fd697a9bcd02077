SELECT * FROM holidays_of_all_years WHERE year(holiday_date) IN (SELECT year(slot_date) FROM appointment_mutations)
