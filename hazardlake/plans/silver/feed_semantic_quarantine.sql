-- uses: judged_messages
SELECT DISTINCT table_name, message_id, arrived_at, entity_id, faults AS rejection_reason
FROM judged_messages
WHERE faults <> ''
