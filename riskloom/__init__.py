"""riskloom: loan-default scoring on Spark.

Raw application and credit-history tables are rolled up into one feature row
per applicant (the Silver and Gold layers), profiled, prepared for modelling,
fed to Spark MLlib classifiers, evaluated against business targets, explained
with Shapley values and scored in batch. Every step is a DataFrame-in,
DataFrame-out function so that the whole flow stays distributed.

Subpackages:

* ``sources``    declared schemas, readers and writers
* ``functions``  column-expression helpers (ratios, flags, bins, row statistics)
* ``operators``  reusable operators: rollups, layers, profiling, preparation,
  models, evaluation and explanations
* ``plans``      end-to-end jobs that read a table folder and return a result
* ``streaming``  incremental versions of the history rollups
"""

__version__ = "0.1.0"
