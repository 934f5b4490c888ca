SELECT row_no, category, area, avg_price,
       CASE WHEN score IS NULL THEN 5.0 WHEN score < 3 THEN 3.0 WHEN score > 5 THEN 5.0 ELSE score END::DOUBLE AS score,
       main_scene, business_hours, dish_feature
FROM catalog_rows
