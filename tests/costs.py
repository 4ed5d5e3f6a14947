"""Context managers that track the input, output and shuffle metrics of Spark jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession


@contextmanager
def _track_task_metric(name: str, spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a callable that returns the metric's total. The total is only available after the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = jvm_context.statusStore().stageList(
            None, False, False, empty_quantiles, []
        )
        return map(stages.apply, range(stages.size()))

    baseline_stage_id, total = (
        next((stage.stageId() for stage in iter_stages_newest_first()), -1),
        0,
    )
    yield lambda: total
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        total += getattr(stage, name)()


track_rows_scanned = partial(_track_task_metric, "inputRecords")
rows_written = partial(_track_task_metric, "outputRecords")
rows_shuffled = partial(_track_task_metric, "shuffleWriteRecords")
bytes_shuffled = partial(_track_task_metric, "shuffleWriteBytes")
bytes_written = partial(_track_task_metric, "outputBytes")
