SELECT entry ->> '$' AS patient_id, count(DISTINCT document_id) AS document_count
FROM (SELECT document_id, unnest(json_extract(entries, '$[*]')) AS entry FROM opt_out_lists)
WHERE json_type(entry) = 'VARCHAR' AND (entry ->> '$') <> ''
GROUP BY 1
