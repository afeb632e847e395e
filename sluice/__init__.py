"""sluice: Spark jobs for a mobile top-up monitor, a job-posting salary report and keyed change logs.

The package is organised by role:

* ``sources``   — readers for landed message records, text-line tables and change logs;
* ``functions`` — column-expression helpers (tokenising, decimal text, compact timestamps, rates);
* ``operators`` — DataFrame-to-DataFrame building blocks shared by batch and streaming jobs;
* ``sinks``     — repeatable writers for key-value tables, report tables and text reports;
* ``streaming`` — Structured Streaming queries with checkpointed state;
* ``plans``     — whole jobs that read a folder of tables and return a result DataFrame.
"""

__version__ = "0.1.0"
