from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest

from shelfcast.runtime import (
    JobsFailedError,
    checkpoint,
    run_concurrently,
    get_shared_folder,
    stage,
    staging,
)


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        uri.startswith(checkpoint_dir.as_uri())
        for uri in stage(spark.range(3)).inputFiles()
    )
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )


def test_staging_removes_intermediate_files_on_exit_and_preserves_result(spark):
    original_conf = spark.conf.getAll
    with staging(spark) as stage_intermediate:
        intermediate_df = stage_intermediate(spark.range(3))
        result_df = stage(intermediate_df.distinct())
    assert not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_df.inputFiles()
    )
    assert result_df.count() == 3 and spark.conf.getAll == original_conf


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    cluster_session = MagicMock()
    cluster_session.sparkContext.master = master
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_all_concurrent_jobs_finish_before_failure_is_raised(spark):
    counts = []
    with pytest.raises(JobsFailedError, match="Failed: broken"):
        run_concurrently(
            spark,
            {
                "broken": lambda: 1 / 0,
                "sound": lambda: counts.append(spark.range(5).count()),
            },
        )
    assert counts == [5]
