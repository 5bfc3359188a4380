"""Batch jobs and reports, one module per subject area.

Every public job takes ``(spark, data_dir)`` and returns a DataFrame; jobs
that publish tables write them below the session's shared folder
(``tessera.session.output_path``) and return what they wrote.
"""
