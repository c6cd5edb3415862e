"""storelens: retail and business analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - reading tables, the store-report feed loader, sinks.
* ``functions`` - Column helpers (report periods, safe ratios, text normalisation).
* ``operators`` - DataFrame -> DataFrame analytics, grouped by business domain.
* ``plans``     - runnable jobs: each takes ``(spark, data_dir)``, reads the tables it
                  needs from ``data_dir`` and returns the result DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental load and the alerts.
"""

__version__ = "0.1.0"
