"""platewise: rating and review analytics for a meal service, as Spark DataFrame jobs.

Subpackages:

* ``functions``  column expressions shared by the operators (text clean-up, number parsing,
  tie orders);
* ``sources``    readers and writers: Parquet, CSV, catalog tables, topics, JDBC, models;
* ``operators``  ``DataFrame -> DataFrame`` building blocks: cleaning, statistics, features,
  baselines, item-based CF, ALS, cosine neighbours, review events, serving views, policy;
* ``streaming``  Structured Streaming jobs that keep serving tables and window stats current;
* ``plans``      end-to-end jobs over a folder of tables, one function per report or table.
"""

__version__ = "0.1.0"
