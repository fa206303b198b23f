SELECT DISTINCT dt_folder, strptime(dt_folder, '%Y%m%d')::DATE AS dt FROM event_lines
