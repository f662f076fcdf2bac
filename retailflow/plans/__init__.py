"""The reports. Each public job takes ``(spark, folder)`` plus parameters and returns a DataFrame."""
