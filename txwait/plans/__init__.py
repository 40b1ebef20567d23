"""End-to-end batch jobs over a data folder.

Every job is a function ``job(spark, data_dir, ...)`` that reads the landed
tables of ``data_dir`` (``tx_records``, ``rpc_frames``, ``training_snapshots``,
``index_docs``) and returns a DataFrame; optional keyword arguments set the
job's parameters and sinks.
"""
