-- Whether each upload is accepted, or the first reason why not.
-- uses: upload_files, upload_cells, feature_names
WITH bad_cells AS (
    SELECT upload_id
    FROM upload_cells
    WHERE CASE WHEN feature IS NULL OR cell IS NULL THEN true
               WHEN feature IN ('user_id', 'label') OR feature = 'order_size_std' AND cell = '' THEN false
               WHEN NOT regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN true
               ELSE isfinite(try_cast(cell AS DOUBLE)) IS NOT TRUE END
), files AS (
    SELECT *, list_sort(list_filter(header, lambda name: name NOT IN ('user_id', 'label'))) AS features
    FROM upload_files
)
SELECT upload_id,
       CASE WHEN ends_with(file_name, '.csv') IS NOT TRUE THEN 'bad_extension'
            WHEN len(data_lines) = 0 THEN 'no_rows'
            WHEN list_unique(header) < len(header) THEN 'bad_columns'
            WHEN features <> (SELECT list(feature ORDER BY feature) FROM feature_names) THEN 'bad_columns'
            WHEN upload_id IN (SELECT upload_id FROM bad_cells) THEN 'bad_values'
            ELSE 'accepted' END AS status,
       len(data_lines) AS n_rows
FROM files
