SELECT row_no, category, area, avg_price, score, main_scene, business_hours,
       CASE WHEN length(dish_feature) > 50 THEN substr(dish_feature, 1, 50) || '...' ELSE dish_feature END AS dish_feature
FROM catalog_rows
