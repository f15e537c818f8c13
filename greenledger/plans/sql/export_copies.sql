SELECT * FROM usage_export
