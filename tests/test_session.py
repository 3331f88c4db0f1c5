"""Where intermediate tables go when the cluster names no checkpoint folder."""

from __future__ import annotations

import pytest

from cellarlens.session import warehouse_folder


def test_a_single_machine_may_use_its_own_warehouse():
    assert warehouse_folder("file:/srv/warehouse/", "local[8]") == "file:/srv/warehouse/_intermediate"


def test_a_cluster_uses_a_shared_warehouse():
    assert warehouse_folder("hdfs://names/warehouse", "yarn") == "hdfs://names/warehouse/_intermediate"


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[3,2,1024]"])
def test_a_cluster_never_stores_on_one_machine(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        warehouse_folder("file:/srv/warehouse", master)
