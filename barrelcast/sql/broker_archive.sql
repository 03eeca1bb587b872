SELECT topic, "partition", "offset", CAST(timezone('UTC', "timestamp") AS DATE) AS archive_day,
  octet_length(value) AS value_bytes, sha256(value) AS value_digest
FROM broker_messages
