SELECT patient_id, slot_ts, postcode, distance_m FROM build_slots LEFT JOIN postcode_distances USING (postcode)
