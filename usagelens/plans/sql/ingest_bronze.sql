-- The raw layer.
SELECT * FROM bronze
