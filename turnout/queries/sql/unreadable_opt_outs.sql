SELECT document_id FROM opt_out_documents ANTI JOIN opt_out_lists USING (document_id)
