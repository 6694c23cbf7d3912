"""Jobs over the student tables, each a function of (spark, data folder).

``reports`` holds the report job, ``notebook`` the exploratory analyses,
``zone`` the clean-zone maintenance and profiling jobs, ``ingest`` the
producer and consumer, and ``early_warning`` the model jobs.
"""
