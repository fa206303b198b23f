SELECT false AS table_exists FROM (SELECT 1 FROM event_lines WHERE dt_folder = '20240315' LIMIT 1)
