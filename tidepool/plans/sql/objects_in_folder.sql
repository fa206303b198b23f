SELECT generation, bucket, name FROM landed_objects WHERE split_part(name, '/', 1) = 'in1'
