-- The last accepted description of labels 1 to 6.
-- uses: refused_description_files
SELECT label, description, edit_id
FROM (SELECT unnest([1, 2, 3, 4, 5, 6]) AS label)
LEFT JOIN (SELECT * FROM description_edits ANTI JOIN refused_description_files USING (file_id)) USING (label)
QUALIFY row_number() OVER (PARTITION BY label ORDER BY file_id DESC, edit_id DESC) = 1
