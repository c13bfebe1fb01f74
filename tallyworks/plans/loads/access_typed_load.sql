SELECT line_no, open_id, user_id, visited_at, slot_start, province, city, ip, content_no FROM visits
