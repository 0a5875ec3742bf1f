"""Spark session setup, shared scratch storage and concurrent execution of independent jobs."""

from __future__ import annotations

import logging
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import Folder

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class JobsFailedError(RuntimeError):
    """Raised when one or more independent jobs failed. The remaining jobs ran to completion."""


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to ``spark-submit`` and the cluster's defaults."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Iterations and micro-batches reuse their plans, and a multi-job pipeline exceeds the default 100 entries.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not folder:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = Folder(spark, f"file:{tempfile.gettempdir()}").make_temporary().path
    if (
        not current_checkpoint_dir
        or f"{urlparse(folder).path.rstrip('/')}/" not in f"{current_checkpoint_dir}/"
    ):
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).make_temporary().path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so downstream plans get column pruning and accurate size statistics."""
    return _materialize_to_parquet(df, create_scratch_folder(df.sparkSession))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``stage`` function for large multi-step jobs. Its tables are deleted when the context exits.

    Inside the context, each step's shuffle files are deleted as soon as its result is written, so disk usage depends on
    the largest step rather than the sum of all steps. Use the module-level ``stage`` for results needed after exit.
    """
    with configured(spark, {_SHUFFLE_CLEANUP_CONF: "true"}), Folder(
        spark, get_shared_folder(spark)
    ).temporary() as folder:
        yield lambda df: _materialize_to_parquet(df, folder.path)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across several actions and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count. A cluster may still be scaling up, so its shuffle partition count is a lower bound."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, or round-robin if none are given, before a step that is expensive for its input size.

    Adaptive query execution only considers data size and would coalesce the rows into a few partitions.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def ship_modules_with_tasks(*module_names: str) -> None:
    """Register modules to be pickled by value, so they do not need to be installed on the executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def try_run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], object]]
) -> dict[str, BaseException]:
    """Run independent jobs concurrently. Failures are logged and returned by job name without stopping other jobs."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    for name, error in failures.items():
        log.error("%s failed: %s", name, error)
    return failures


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], object]]
) -> None:
    """Like ``try_run_concurrently``, but raise ``JobsFailedError`` after all jobs finish if any of them failed."""
    raise_failures(try_run_concurrently(spark, jobs))


def raise_failures(failures: Mapping[str, BaseException]) -> None:
    if failures:
        raise JobsFailedError(f"Failed: {', '.join(failures)}") from next(
            iter(failures.values())
        )


def _materialize_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
