"""tidemark: incremental extracts and change feeds over entity-attribute-value workbooks
and an article master, as Spark DataFrame jobs.

Packages: ``sources`` (declared-schema scans and per-run state), ``functions`` (column
expressions), ``operators`` (DataFrame -> DataFrame steps), ``plans`` (the two feeds and
the replay), ``streaming`` (continuous capture) and ``jobs`` (one ready-to-run job per
query, with reference SQL where a result can be stated exactly).
"""
