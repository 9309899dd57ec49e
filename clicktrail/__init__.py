"""clicktrail: clickstream analytics on Spark DataFrames.

From a table of user actions (search, click, order, pay) the library ranks the
most-clicked products of every sales area, rebuilds session paths, measures
page-to-page conversion along any number of funnels and shapes results into
chart-ready series. Every job is a lazy DataFrame plan; Catalyst chooses the
physical strategy and the library only steers it where data skew demands.

Subpackages:

* ``sources``    readers and writers: tab-separated logs, catalog tables, JDBC
* ``functions``  column expressions: tier and seller labels, percents, parsing
* ``operators``  DataFrame -> DataFrame building blocks (sessions, funnels, ...)
* ``plans``      end-to-end jobs that wire sources, operators and sinks
* ``streaming``  Structured Streaming versions of the running reports
"""

__version__ = "0.1.0"
