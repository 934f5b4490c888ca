SELECT c.row_no, c.category, c.area,
       CASE WHEN r.category IS NOT NULL AND c.avg_price < r.price_min THEN r.price_min
            WHEN r.category IS NOT NULL AND c.avg_price > r.price_max THEN r.price_max
            ELSE c.avg_price END::INTEGER AS avg_price,
       c.score, c.main_scene, c.business_hours, c.dish_feature
FROM catalog_rows c LEFT JOIN category_rules r ON c.category = r.category
