"""PySpark jobs for a business-registry feed.

``functions`` holds layouts, constants and column expressions; ``sources``
reads registry datasets and landed delivery files; ``operators`` are
DataFrame-to-DataFrame steps; ``sinks`` write lake datasets and published
tables; ``plans`` are the jobs over a registry root; ``streaming`` loads
deliveries as they land and keeps running aggregates.
"""
