"""Jobs and reports: each public ``(spark, folder)`` function reads the tables of
``folder`` and returns one result DataFrame."""
