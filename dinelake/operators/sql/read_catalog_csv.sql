SELECT row_no, nullif(category, '') AS category, nullif(area, '') AS area, avg_price, score,
       nullif(main_scene, '') AS main_scene, nullif(business_hours, '') AS business_hours,
       nullif(dish_feature, '') AS dish_feature
FROM catalog_rows
