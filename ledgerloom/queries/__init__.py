"""Job entry points. Each takes ``(spark, data_dir)``, where ``data_dir`` contains the staged Parquet tables.

Stateful jobs create a temporary store under the session's checkpoint directory. For a persistent store,
call the functions in ``ledgerloom.plans`` and ``ledgerloom.streaming`` with your own paths.
"""
