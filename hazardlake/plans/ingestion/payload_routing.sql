-- uses: routed_targets
SELECT batch_id, data_id, data_date, outcome, if(outcome = 'written', row_count, 0) AS row_count
FROM routed_targets
