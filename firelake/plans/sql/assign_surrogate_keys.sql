SELECT src_pos, row_number() OVER (ORDER BY src_pos) AS foco_id FROM complete
