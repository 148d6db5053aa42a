SELECT files.file_id,
  if(reply_id IS NULL, 'overdue', 'answered') AS status,
  reply_id,
  (epoch_us(replied_at) - epoch_us(landed_at)) // 1000000 AS wait_seconds
FROM <<named_files>> AS files
LEFT JOIN csv_replies AS replies
  ON replies.file_id = files.file_id
  AND reply IS NOT NULL
  AND epoch_us(replied_at) - epoch_us(landed_at) BETWEEN 0 AND 3600000000
WHERE file_type <> 'unknown'
QUALIFY row_number() OVER (PARTITION BY files.file_id ORDER BY replied_at, reply_id) = 1
