"""End-to-end jobs.

Each job takes a ``SparkSession`` and the folder holding the input tables and
returns a DataFrame.  Jobs that publish files write them under the session's
checkpoint folder and return what they wrote, read back.  Each job's
``*_SQL`` constant states the same result in plain SQL over the tables, as a
cross-check run with an embedded engine in the tests.
"""
