SELECT * FROM due_for_call
ANTI JOIN recently_reached USING (patient_id)
ANTI JOIN admitted_patients USING (patient_id)
ANTI JOIN read_opt_outs USING (patient_id)
