"""Season-partitioned landing and cleaning of football feeds on Spark.

``sources`` reads landed tables and writes the two layers, ``functions`` holds
column functions, ``operators`` table operators and data-quality gates, ``plans``
the feed specs and jobs, and ``streaming`` the continuous forms of the play jobs.
"""
