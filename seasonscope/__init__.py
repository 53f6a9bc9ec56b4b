"""seasonscope: seasonal patterns in weekly counts, as composable Spark DataFrame operators.

Subpackages:

* ``functions`` - Column expressions: week labels, ISO calendar, cell parsing;
* ``sources`` - readers of the wide snapshot, the observation feed and reference tables, and the sinks;
* ``operators`` - DataFrame -> DataFrame building blocks (seasonality, series, feed, checks, ...);
* ``plans`` - the queries and jobs, each a function of a session and a folder of tables;
* ``streaming`` - Structured Streaming jobs over the feed.
"""
