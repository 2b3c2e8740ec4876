-- The standardized shoppers, one row per feature.
-- uses: scaled_profiles
SELECT * FROM scaled_profiles UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (user_id, label))))
