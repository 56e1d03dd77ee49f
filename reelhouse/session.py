"""Where jobs keep their working files.

Jobs that write intermediate or published data put it under the shared
folder the cluster names in ``spark.checkpoint.dir``; every run takes a new
sub-folder so reruns never collide. Only a local-mode session without that
setting falls back to a fresh temporary folder (and records it as the
checkpoint folder), which is what tests and laptops need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def workspace(spark: SparkSession) -> str:
    """Return the shared working folder of this session."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run Python on executors (archive expansion and landing,
    for example) refer to functions of this package. The package
    is zipped on the driver into the shared working folder and distributed
    with ``addPyFile``, so it works whether or not executors have it
    installed.
    """
    import io
    import os
    import zipfile

    import reelhouse
    from reelhouse.sinks import files

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(reelhouse.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(package)))
    target = f"{run_folder(spark, 'package')}/reelhouse.zip"
    files.write_bytes(spark, target, buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
