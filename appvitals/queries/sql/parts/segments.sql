-- Each row of `facts` once per dimension.
SELECT 'gender' AS dimension, coalesce(gender::VARCHAR, 'unknown') AS dimension_value, * FROM facts
UNION ALL SELECT 'age', coalesce(age::VARCHAR, 'unknown'), * FROM facts
UNION ALL SELECT 'os', coalesce(os, 'unknown'), * FROM facts
