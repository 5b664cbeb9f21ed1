"""Jobs and reports.

Most consist of two functions: one that takes DataFrames or directories and implements the logic,
and a ``(spark, data_dir)`` query that runs it on the tables in a directory and returns the result.
Queries write their tables to a new directory under ``spark.checkpoint.dir``.

Three terms are used consistently throughout:

submission
    One visit to a form, identified by its landing id regardless of how often it was ingested. It
    is finished if it has a submission timestamp.
person
    The email address given in a submission or a booking, lowercased and trimmed.
lead
    A row of the lead table: the latest submission for an exact email and phone combination.
"""
