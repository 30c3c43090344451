SELECT batch_id, item_no, row_id, outcome, sync_error FROM reconciled
