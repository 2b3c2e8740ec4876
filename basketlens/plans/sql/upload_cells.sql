-- Every cell under its header name. A line of the wrong length gives a null name or cell.
-- uses: upload_files
SELECT upload_id, row_no, unnest(header) AS feature, unnest(string_split(line, ',')) AS cell
FROM (SELECT upload_id, header, generate_subscripts(data_lines, 1) AS row_no, unnest(data_lines) AS line
      FROM upload_files)
