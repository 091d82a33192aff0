SELECT * FROM payments WHERE updated_at >= $start_ts AND updated_at < $end_ts
