"""Ready-to-run invoice jobs.

Every job is a function of ``(spark, data_dir)`` that reads its tables from ``data_dir`` and returns a DataFrame.
Jobs that write also take ``out_dir``, which defaults to a new folder in the cluster's shared folder. Jobs that modify
the stored graph use the graph in ``out_dir`` if it exists, and otherwise start from the one in ``data_dir``.
``data_dir`` is never modified.
"""
