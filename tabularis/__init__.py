"""tabularis: feature engineering, model training and batch scoring as Spark jobs.

The package turns raw prediction tables (CSV, Parquet or sparse text) into
engineered features, trains linear, neural-network, boosted-tree and
field-aware factorization models as distributed jobs, evaluates them and
writes answer files.  Every operator is a DataFrame function, a
``pyspark.ml`` stage or a job built from them.

Sub-packages:

``sources``    readers, parsers, writers and checkpoint storage
``functions``  column expressions (array math, losses, images, hashing)
``operators``  feature, statistics, sampling and metric operators
``models``     estimators and their distributed training loops
``plans``      end-to-end jobs over named tables, one function per job
``streaming``  the same fitted transforms applied to streams
"""

__version__ = "0.1.0"
