-- The hourly refresh returns the feature-store summary of the frame it wrote.
SELECT * FROM {q:feature_store_summary} s
