SELECT slot_start, count(DISTINCT (partition_id, msg_offset)) AS visits FROM visit_deliveries GROUP BY slot_start
