from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col
from flatlens.errors import MissingInputError
from flatlens.plans.sql import load_query_definitions
from flatlens.sources import files, scratch
from flatlens.sources.warehouse import Warehouse
from tests.comparing import column

SQL = load_query_definitions()
FAST_MODELS = ["baseline_median", "linear_regression"]


def test_reading_partially_written_table_raises(spark, tmp_path):
    layer = Warehouse(spark, str(tmp_path)).clean
    layer.write("numbers", spark.range(5))
    with pytest.raises(Exception, match="stopped"):
        layer.write(
            "numbers",
            spark.range(5).filter(assert_true(col("id") < 4, "stopped").isNull()),
        )
    with pytest.raises(MissingInputError, match="unfinished"):
        layer.read("numbers")


@pytest.mark.parametrize("layer_name", ["raw", "exports"])
def test_unmanaged_files_are_not_overwritten(spark, tmp_path, layer_name):
    layer = getattr(Warehouse(spark, str(tmp_path)), layer_name)
    unmanaged_file = Path(layer.path("rentals"))
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("precious")
    with pytest.raises(FileExistsError, match="left alone"):
        layer.write("rentals", spark.range(1))
    assert unmanaged_file.read_text() == "precious"


def test_staged_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = scratch.staged(spark.range(3))
    with scratch.scratch_scope(spark):
        path = scratch.staged(spark.range(3)).inputFiles()[0]
        assert scratch.get_checkpoint_folder(spark).removeprefix("file:") in path
        checkpoints = set(
            files.list_entry_names(spark, spark.sparkContext.getCheckpointDir())
        )
        assert scratch.checkpoint_table(spark.range(3)).count() == 3
    assert not files.exists(spark, path)
    assert (
        set(files.list_entry_names(spark, spark.sparkContext.getCheckpointDir()))
        <= checkpoints
    )
    assert outer_scope_df.count() == 3
