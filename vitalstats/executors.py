"""Making this package importable in the Python workers of the executors.

Operators that run Python on executors (archive listing, link parsing)
refer to functions of this package, which the workers must import. When the
package is not installed on the cluster, it is zipped once per Spark
application and handed to ``SparkContext.addPyFile``, which copies it to
every executor.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ensure_on_executors(spark: SparkSession) -> None:
    """Ship this package to the executors of ``spark`` unless done already."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="vitalstats-code-")
    archive = shutil.make_archive(os.path.join(folder, "vitalstats"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _shipped.add(key)
