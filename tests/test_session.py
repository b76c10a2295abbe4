import os
from types import SimpleNamespace

import pytest

from tests.helpers import settings
from tillstream.session import (
    LOCAL_SPARK_CONF,
    materialize,
    configure_session,
    scratch,
    get_shared_folder,
)


def test_configure_session_sets_utc_and_preserves_other_settings(spark):
    custom_conf = dict.fromkeys(LOCAL_SPARK_CONF, "77")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo", **custom_conf}):
        configure_session(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert {key: spark.conf.get(key) for key in custom_conf} == custom_conf


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_context_cleans_up_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    entries_before = set(os.listdir(get_shared_folder(spark)))
    with pytest.raises(KeyError), scratch(spark):
        assert materialize(outer_df).count() == 3
        raise KeyError
    assert (
        set(os.listdir(get_shared_folder(spark))) == entries_before
        and outer_df.count() == 3
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
