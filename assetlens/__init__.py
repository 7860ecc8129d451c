"""Network-asset monitoring and event-stream analytics on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers,
dimensions, replays, sinks), ``operators`` (DataFrame transforms),
``plans`` (ready queries over a folder of stored tables) and ``streaming``
(replay-safe ``foreachBatch`` jobs).
"""
