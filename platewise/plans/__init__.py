"""End-to-end jobs over a folder of stored tables.

Each public job takes ``(spark, root)``, where ``root`` is the folder holding one Parquet
dataset per table, and returns a DataFrame. Jobs that also publish files (reports, model
outputs, catalog tables) write them under ``output_dir(spark, root, job)`` unless given a
folder. SQL constants next to a job state the same result in plain SQL over the tables.
"""
