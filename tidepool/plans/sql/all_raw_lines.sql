SELECT line AS value FROM event_lines
