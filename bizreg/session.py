"""Session-level helpers: where jobs keep intermediate data.

Jobs that must write before they can answer (lake datasets, ledger versions,
stream checkpoints, published tables) keep that data below the shared folder
the cluster names in ``spark.checkpoint.dir``, so that any executor can read
it back and a lost executor never loses it.  Only on a local master with no
such folder configured does the library pick one itself.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local master without one gets a fresh folder of its own, which is also
    registered as the checkpoint folder; a cluster without one is an error.
    """
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; registry jobs need a shared folder for their "
            "intermediate datasets"
        )
    folder = tempfile.mkdtemp(prefix="bizreg-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset folder exists (an entity with no file yet has none)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def run_concurrently(jobs: dict[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Run independent Spark actions from several driver threads.

    Spark schedules jobs of one application side by side, so small writes
    share the executors instead of waiting for each other.  Every job runs
    to its end; the first failure is raised afterwards.
    """
    results: dict[str, T] = {}
    errors: list[Exception] = []
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(jobs)))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return results
