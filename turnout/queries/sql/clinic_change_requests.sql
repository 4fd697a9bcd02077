SELECT
    call_date, clinic, count(*) FILTER (remark = 'wants_move') AS move_requests,
    count(*) FILTER (remark = 'wants_cancel') AS cancel_requests,
    list({appointment_id: appointment_id, patient_id: patient_id, remark: remark, note: note} ORDER BY appointment_id)
        AS requests
FROM addressed_change_requests
GROUP BY 1, 2
