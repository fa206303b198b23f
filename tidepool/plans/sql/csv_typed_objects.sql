SELECT generation, name, content_type FROM landed_objects WHERE contains(content_type, 'csv')
