"""Run a pipeline of corpus stages with checkpoints, so an interrupted job resumes after its last completed stage."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.tables import load
from halfstar.plans.checksums import fingerprint
from halfstar.plans.scratch import scratch_scope
from halfstar.sources.versioned import VersionedFolder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
_INPUTS = ("documents", "labels", "benchmark")
_REPORT_SCHEMA = (
    "stage string, rows_in bigint, rows_out bigint, reused boolean, path string"
)


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Run the stages, save each output under `output_dir`, and return (stage, rows_in, rows_out, reused, path).

    An output is reused only if it is complete and was produced by stages with the same names from the same documents,
    labels and benchmark. This check costs one scan of those tables. Rename a stage when its code or settings change.
    """
    inputs = {name: load(spark, data_dir, name) for name in _INPUTS}
    lineage = [
        fingerprint(table.select(F.to_json(F.struct("*")).alias("row")))
        for table in inputs.values()
    ]
    docs = inputs["documents"]
    n_rows = inputs["documents"].count()
    report = []
    for name, stage in stages:
        lineage.append(name)
        lineage_hash = hashlib.sha256(repr(lineage).encode()).hexdigest()[:16]
        folder = VersionedFolder(spark, f"{output_dir}/{name}")
        is_current = (
            latest := folder.latest()
        ) is not None and latest.label == lineage_hash
        if not is_current:
            with scratch_scope(spark):
                folder.replace(lineage_hash, rows=stage(spark, docs, data_dir))
        docs, n_input_rows = folder.read("rows"), n_rows
        n_rows = docs.count()
        report.append(
            (name, n_input_rows, n_rows, is_current, f"{folder.latest().path}/rows")
        )
    return spark.createDataFrame(report, _REPORT_SCHEMA)
