"""tessera: everyday data-engineering jobs on Spark DataFrames.

The package is organised by what the code does:

* ``sources``   -- readers, loaders and writers at the edges of a job;
* ``functions`` -- column expressions (parsing, rounding, keys, text rules);
* ``operators`` -- reusable DataFrame-to-DataFrame building blocks
  (joins, windows, aggregates, change capture, history, modelling, quality);
* ``plans``     -- the batch jobs and reports built from them, one module per
  subject area, each taking ``(spark, data_dir)``;
* ``streaming`` -- Structured Streaming versions of the click jobs.
"""

__version__ = "0.1.0"
