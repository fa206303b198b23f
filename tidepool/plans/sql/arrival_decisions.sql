SELECT generation, name,
       split_part(name, '/', 1) = 'in1' AND coalesce(contains(content_type, 'csv'), false) AS accepted,
       CASE WHEN split_part(name, '/', 1) <> 'in1' THEN 'folder'
            WHEN NOT coalesce(contains(content_type, 'csv'), false) THEN 'content_type' END AS reason
FROM landed_objects WHERE bucket = 'app-drop-in'
