"""dimcal: warehouse dimension loading and business-calendar measures on Apache Spark.

The package is organised by what a data team reaches for:

- ``dimcal.functions``: column expressions (working days and hours, first pay date,
  name and label rules) and their registration as SQL functions.
- ``dimcal.operators``: DataFrame-to-DataFrame operators (merges, type 1 and type 2
  slowly changing dimensions, constraint checks, the employee report).
- ``dimcal.sources``: declared table schemas, readers, the work area and catalog helpers.
- ``dimcal.plans``: complete jobs over a folder of tables, one function per job.
- ``dimcal.streaming``: Structured Streaming forms of the insert log and the type 2 load.
- ``dimcal.session``: session settings sized for the data volume.

``python -m dimcal <module>.<job> <tables_dir> <output> --checkpoint-dir <shared folder>`` runs
one job and writes its result as Parquet.
"""

__version__ = "0.1.0"
