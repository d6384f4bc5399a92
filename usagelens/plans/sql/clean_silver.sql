-- The clean layer.
SELECT * FROM silver
