"""Spark jobs for tab-separated activity logs of phone identifiers.

Subpackages:

* ``functions``: column expressions (tab fields, report keys, lenient times);
* ``sources``: log files and tables, count report files, the history table;
* ``operators``: ``DataFrame -> DataFrame`` building blocks;
* ``plans``: batch jobs and queries over stored tables;
* ``streaming``: Structured Streaming jobs over a log directory.
"""

__version__ = "0.1.0"
