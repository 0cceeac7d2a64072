SELECT file_id, line_no, feed, reason, line_text FROM judged_lines WHERE reason IS NOT NULL
