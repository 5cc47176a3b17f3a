"""stresslab: customer liquidity-stress scoring on Spark.

The package turns monthly mobile-money activity into one wide row per customer,
derives trend and cash-flow features, profiles, cleans and encodes the table,
trains logistic and boosted-tree classifiers, blends their scores and evaluates
them with exact distributed metrics.

Modules:

- ``stresslab.sources``: readers and writers (snapshot tables with a declared
  schema, score files, JSON reports).
- ``stresslab.functions``: Column builders (missing-value tests, safe division,
  clipping, row-wise statistics).
- ``stresslab.operators``: DataFrame -> DataFrame operators (ledger rollups,
  features, preparation, ranking, metrics, blends, models).
- ``stresslab.plans``: end-to-end jobs over a folder of tables.
- ``stresslab.streaming``: the incremental ledger rollup.
"""

__version__ = "0.1.0"
