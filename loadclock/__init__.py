"""loadclock: file-turnaround analytics on Spark.

Traces each delivered file from landing to load across many tenants' file
inventories, processing-step logs, load-job logs and load logs, and reports
how long loading took against agreed targets.
"""

__version__ = "0.1.0"
