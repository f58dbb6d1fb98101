"""Named jobs over a folder of tables.

Every job takes ``(spark, folder)``: it reads the tables it needs from
``folder`` with their explicit schemas and returns a DataFrame. Jobs that
commit new table versions write them below the session's shared checkpoint
folder (``spark.checkpoint.dir``).

Where a job's result can be stated in SQL, a ``<job>.sql`` file beside its
module gives that statement over views named after the tables; the tests
compare both.
"""
