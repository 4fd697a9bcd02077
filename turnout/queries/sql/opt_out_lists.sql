SELECT document_id, body -> '$.patientnrs' AS entries
FROM (SELECT document_id, CASE WHEN json_valid(body) THEN body END AS body FROM opt_out_documents)
WHERE json_type(body, '$.patientnrs') = 'ARRAY'
