"""Streams over several arrival files, stopped and restarted, equal the batch jobs over all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window
from fleetlens.operators import features, training
from fleetlens.plans import model_jobs


def _arrival_files(spark, df, folder, order_col, parts=4, resend_from_first=25):
    """Write df as ``parts`` files in arrival order; the third file also resends rows of the first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, df.columns[0])))
    chunks = [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]
    chunks[2] = chunks[2].unionByName(chunks[0].limit(resend_from_first))
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{folder}/part-{i}"
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


@pytest.fixture(scope="module")
def small_forest(spark, tmp_path_factory, data_root):
    """A small forest (20 trees) for fast streaming checks; quality is tested elsewhere."""
    tiny = f"{data_root}/sf0.001"
    split = model_jobs.full_split(spark, tiny)
    train = training.with_weights(split.where(~F.col("is_test")), "fault_flag")
    params = training.ForestParams(num_trees=20, max_depth=6)
    model = training.fit(training.forest_pipeline(model_jobs.FULL_FEATURES, "fault_flag", params), train)
    path = str(tmp_path_factory.mktemp("model") / "forest")
    training.save_model(model, path)
    return path


def test_payload_stream_needs_a_saved_model(spark, scratch):
    with pytest.raises(training.ModelNotTrainedError, match="not trained"):
        training.load_model(spark, f"{scratch}/no-model-here")
