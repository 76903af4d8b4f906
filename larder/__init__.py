"""larder: clean, profile and cluster a food-product catalogue with Spark.

The package turns a wide, dirty product dump into a clean numeric sample,
loads typed product tables, prepares the twelve nutrient features, fits and
scores k-means models and writes cluster labels back.  It also counts words
in text files.  Every step is a function from DataFrames to DataFrames built
on the DataFrame API, Spark SQL and Spark ML, so Catalyst plans the work and
executors do it.

Sub-packages:

* ``functions``  - column expressions (missing values, epoch and text times,
  barcodes, tokens, guards that fail a job on bad values).
* ``sources``    - readers and writers: CSV, gzipped TSV, text, JDBC, tables.
* ``operators``  - cleaning, profiling, sampling, features, clustering, text
  and product-table checks.
* ``plans``      - whole jobs: subset building, ingest, training, and the
  catalogue jobs that run them over a folder of tables.
* ``streaming``  - Structured Streaming versions of ingest and running counts.

``python -m larder --list`` lists the catalogue jobs; ``python -m larder JOB
TABLES`` runs one over a folder of tables.
"""

__version__ = "0.1.0"
