SELECT line_id, file_name, line_no,
    CASE WHEN ends_with(line, chr(13)) THEN line[:-2] ELSE line END AS body,
    [nullif(nullif(CASE WHEN field LIKE '"%"' THEN field[2:-2] ELSE field END, ''), 'NA')
        FOR field IN string_split(body, ',')] AS fields
FROM result_lines
