"""Cloud cost analytics on Spark.

Daily per-resource billing facts from several clouds are cleaned into one
curated table and analysed with DataFrame operators: spend trends, spike
detection with the resources behind each spike, inventory, waste detection,
priced savings and resolution of loose service and instance-type names.

Operators take and return DataFrames and compose with ``DataFrame.transform``.
Jobs in ``spendgrid.plans`` read tables from a folder and return the result of
one analysis.
"""

__version__ = "0.1.0"
