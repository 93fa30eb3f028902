"""Session settings and output folders used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# JSON objects with a repeated key keep the last value, as Python's json module does.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the decoders rely on and return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Job outputs, quarantine tables and stream checkpoints live below it, so
    they survive the loss of any executor. There is no machine-local fallback:
    a cluster must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/streamtally/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession, zip_dir: str) -> str:
    """Zip this package into ``zip_dir`` and add it to the context so Python workers can import it.

    Only the Python-UDF paths (custom codecs, grouped state functions) need
    this. Installed deployments pass the package with ``--py-files`` or
    install it on every node instead. Returns the zip path; a context gets
    the package once.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    shipped = getattr(sc, "_streamtally_zip", None)
    if shipped:
        return shipped
    pkg = os.path.dirname(os.path.abspath(__file__))
    path = os.path.join(zip_dir, "streamtally.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(path)
    sc._streamtally_zip = path
    return path
