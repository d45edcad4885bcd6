"""fundcast: fund, market and macro time-series analytics as Spark DataFrame jobs.

Subpackages:
    sources     declared-schema readers, payload parsing, request planning
    functions   Column-level helpers (dates, returns, p-values)
    operators   panel operators (windows, periods, decomposition, tests, models)
    kernels     numpy per-series algorithms run inside grouped pandas UDFs
    plans       end-to-end jobs taking (spark, data_dir)
    streaming   streaming and incremental-merge jobs
"""

__version__ = "0.1.0"
