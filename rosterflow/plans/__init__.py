"""Predefined jobs that run on a feed directory.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write output
also take ``out_dir``, which defaults to a new temporary directory. Rerunning with the same ``out_dir``
resumes from its existing state. The plans in ``live`` also need the hosts of their services.

Each ``<module>_sql`` provides equivalent DuckDB reference queries, which the tests compare
with the plans' results.
"""
