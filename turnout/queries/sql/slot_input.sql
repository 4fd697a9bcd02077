-- The mutations from which slots are derived. Other statements put a cohort in its place.
SELECT m.*, c.clinic FROM clean_mutations m JOIN assign_clinic c ON c.seq = m.seq
