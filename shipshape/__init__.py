"""shipshape: passenger-manifest cleaning and feature preparation on Spark.

Column-parameterised DataFrame operators (profiling, de-duplication, feature
derivation, group-aware imputation, IQR outlier removal with an audit,
one-hot encoding, standardisation, diagnostics and checks), a preset that
applies them to a passenger manifest, CSV ingestion with quarantine,
streaming variants and ready-made jobs over a folder of tables.
"""

__version__ = "0.1.0"
