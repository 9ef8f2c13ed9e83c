"""filingflow: Spark jobs that turn paged, versioned public filing records into analysis-ready tables.

Subpackages:

- ``functions``: Column -> Column readings of loosely typed fields (counts, capacities, months).
- ``operators``: DataFrame -> DataFrame steps (version choice, table builders, reports, profiles).
- ``sources``: the paged record source and the raw and output layers on shared storage.
- ``plans``: end-to-end queries and jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over the change feed.
"""

__version__ = "0.1.0"
