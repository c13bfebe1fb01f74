SELECT line_no, log_date, requested_at, client, url, latency_ms, size_bytes FROM requests
