SELECT m.* REPLACE (f.reason AS reason), f.clinic
FROM clean_mutations m JOIN fill_radiology_reasons f ON f.seq = m.seq
