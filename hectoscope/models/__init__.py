"""Statistical models fitted on Spark, for a whole panel or for each of its series."""
