-- Every aisle with a flag per food category.
SELECT aisle_id, aisle,
       max((category IS NOT DISTINCT FROM 'prepared')::INT) AS prepared,
       max((category IS NOT DISTINCT FROM 'dairy')::INT) AS dairy,
       max((category IS NOT DISTINCT FROM 'gluten')::INT) AS gluten,
       max((category IS NOT DISTINCT FROM 'snack')::INT) AS snack,
       max((category IS NOT DISTINCT FROM 'meat')::INT) AS meat,
       max((category IS NOT DISTINCT FROM 'fish')::INT) AS fish,
       max((category IS NOT DISTINCT FROM 'beverage')::INT) AS beverage,
       max((category IS NOT DISTINCT FROM 'veg')::INT) AS veg
FROM aisles LEFT JOIN aisle_categories ON list_contains(aisle_names, aisle)
GROUP BY aisle_id, aisle
