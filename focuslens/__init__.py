"""focuslens: activity and focus analytics over many users' logs, on Spark.

Window-title samples become classified activity sessions; stored sessions feed
per-user dashboards, streaks and heatmaps, focus forecasts and ranked
schedules, anomaly and regime labels, hashed text embeddings with prototype
classification and clustering, action recommendations with uplift estimates,
and a weighted graph of transitions between activities.

Every operator is a function from DataFrames to a DataFrame, keyed by
``user_id``; ``focuslens.plans.catalog`` binds them to Parquet tables.
"""

__version__ = "0.1.0"
