"""Jobs: the models, dashboard queries, analytics, loads and refreshes.

Each module has pure ``DataFrame -> DataFrame`` builders and ready-made jobs
that take ``(spark, source_dir)``, read the raw tables there and return the
result as a DataFrame.
"""
