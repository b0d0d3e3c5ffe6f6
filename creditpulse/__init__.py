"""creditpulse: an early-warning credit-risk feature engine on Spark.

Batch DataFrame functions define every feature and score; the streaming jobs
reuse the same column expressions.  Modules:

- ``sources``: declared-schema readers for the banking tables and topics.
- ``functions``: column expressions (predicates, scoring, time, text).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: table-folder jobs, including the ones that write results.
- ``streaming``: Structured Streaming jobs.
"""

__version__ = "0.1.0"
