"""viewtally: view counting and top-k ranking over view events, on Spark.

Layers, each built only on the ones before it:

* ``functions``: column expressions (payload checks, UTC buckets, window keys, sketch hashing);
* ``operators``: DataFrame-to-DataFrame steps (decode, filter, count, rank, sketch, merge);
* ``sources``: reading and writing tables, folders and topics, with atomic table replacement;
* ``streaming``: Structured Streaming jobs built from the same operators;
* ``plans``: the named reports and jobs, each a function of (spark, tables folder).
"""

__version__ = "0.1.0"
