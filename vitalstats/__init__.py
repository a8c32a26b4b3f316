"""Cause-of-death statistics on Spark.

Sub-packages:

* ``functions`` — column expressions and the fixed layout of the source files;
* ``sources`` — input tables, staged CSV files, archives, index pages, sinks;
* ``operators`` — reshaping, joins, rates, dashboard views and file checks;
* ``plans`` — the preparation, aggregation and archive jobs, and ready-to-run
  jobs over a data folder (``plans.queries``);
* ``streaming`` — staging archives and refreshing rates as archives land.
"""

__version__ = "0.1.0"
