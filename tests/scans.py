"""Helpers for inspecting the data a query actually scans and shuffles."""

from collections.abc import Iterator
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def _find_plan_nodes(plan: JavaObject, node_type: str) -> Iterator[JavaObject]:
    class_name = plan.getClass().getSimpleName()
    if class_name == node_type:
        yield plan
    if class_name == "AdaptiveSparkPlanExec":
        yield from _find_plan_nodes(plan.executedPlan(), node_type)
    elif class_name.endswith("QueryStageExec"):
        yield from _find_plan_nodes(plan.plan(), node_type)
    else:
        for i in range(plan.children().size()):
            yield from _find_plan_nodes(plan.children().apply(i), node_type)


def _executed_nodes(df: DataFrame, node_type: str) -> list[JavaObject]:
    df.collect()
    return list(_find_plan_nodes(df._jdf.queryExecution().executedPlan(), node_type))


def _executed_scans(df: DataFrame) -> list[JavaObject]:
    return _executed_nodes(df, "FileSourceScanExec")


def shuffled_columns(df: DataFrame) -> set[str]:
    """Run the query and return the names of all shuffled columns."""
    shuffles = _executed_nodes(df, "ShuffleExchangeExec")
    return {name for shuffle in shuffles for name in shuffle.schema().fieldNames()}


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows scanned after row group and page skipping."""
    return sum(
        scan.metrics().apply("numOutputRows").value() for scan in _executed_scans(df)
    )


def pushed_filters(df: DataFrame) -> str:
    return " ".join(
        scan.metadata().apply("PushedFilters") for scan in _executed_scans(df)
    )


def scanned_days(df: DataFrame) -> set[str]:
    folder_names = (Path(file).parent.name for file in df.inputFiles())
    return {
        name.removeprefix("day=") for name in folder_names if name.startswith("day=")
    }


def list_data_folders(warehouse_folder: str) -> set[Path]:
    """Return the data folders of all tables in the warehouse, one per write."""
    return set(Path(warehouse_folder).glob("*/data/*"))
