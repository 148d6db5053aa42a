SELECT top_folder,
  make_timestamp(epoch_us(modified_at))::DATE AS day,
  count(*) AS file_count,
  count(*) FILTER (epoch_us(landed_at) - epoch_us(modified_at) > 86400000000) AS late_count,
  coalesce(sum(length(text)), 0)::BIGINT AS text_chars
FROM <<named_files>>
GROUP BY 1, 2
