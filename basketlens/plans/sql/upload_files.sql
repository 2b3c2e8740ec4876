-- Every upload cut into its header and its non-empty data lines.
SELECT upload_id, file_name, string_split(lines[1], ',') AS header, lines[2:] AS data_lines
FROM (SELECT *,
             list_filter(regexp_split_to_array(coalesce(csv_text, ''), '\r?\n'), lambda line: line <> '')
             AS lines
      FROM profile_uploads)
