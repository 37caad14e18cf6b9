"""larder: Spark jobs that turn landed grocery statistics, recall notices and
industry reports into analysis-ready tables.

Subpackages:

* ``functions``  - Column expressions (period parsing, exact rounding, code
  decoding, title splitting, state tagging, slugs).
* ``operators``  - DataFrame-to-DataFrame building blocks (latest line per key,
  row and calendar windows, rule reports, HTML and PDF extraction).
* ``sources``    - reading landed lines, JSON records and binary files, and
  writing records, files, manifests and named tables.
* ``plans``      - the bronze, silver and gold datasets and the analyses built
  on them, each as a function of DataFrames plus a job over a table folder.
* ``streaming``  - incremental ingestion and release-by-release merges that
  resume after a stop.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions and classes with the Python UDFs that use
# them, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
