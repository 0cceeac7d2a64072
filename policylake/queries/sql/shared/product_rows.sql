-- The four product tables as one.
SELECT 'third' AS product_type, * FROM third_order
UNION ALL BY NAME SELECT 'body' AS product_type, * FROM body_order
UNION ALL BY NAME SELECT 'medical' AS product_type, * FROM medical_order
UNION ALL BY NAME SELECT 'fire' AS product_type, * FROM fire_order
