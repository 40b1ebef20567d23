"""txwait: estimate how long pending Ethereum transactions wait before they are mined.

The package is a set of DataFrame -> DataFrame functions that run unchanged on
batch tables and Structured Streaming inputs:

* ``functions``  column expressions (JSON access, hexadecimal quantity decoding)
* ``sources``    readers and writers at the edges (topic, frame log, snapshots, index)
* ``operators``  the transformations (decode, classify, resolve, fit, score, serialise)
* ``plans``      end-to-end batch jobs over a folder of tables, ``job(spark, data_dir)``
* ``streaming``  the same jobs as checkpointed streaming queries
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
