-- uses: judged_stream
-- Landed ids are doubled, so a streamed message wins a tie with a landed one.
SELECT * REPLACE (2 * message_id + 1 AS message_id) FROM judged_stream WHERE rejection_reason IS NULL
