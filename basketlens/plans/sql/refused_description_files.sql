-- The description files with a faulty row, and the first such row.
SELECT file_id, edit_id,
       CASE WHEN label IS NULL THEN 'missing_label'
            WHEN label NOT BETWEEN 1 AND 6 THEN 'unknown_label'
            WHEN length(description) > 240 THEN 'too_long' END AS reason
FROM description_edits
WHERE reason IS NOT NULL
QUALIFY edit_id = min(edit_id) OVER (PARTITION BY file_id)
