"""The waste statistics run: reshape, completeness, enrichment, multi-grain
totals, region leader and class rollup, each written out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quarry.operators import reporting as rep
from quarry.sources.files import write_report


def waste_report(spark: SparkSession, wide: DataFrame, register: DataFrame, codes: DataFrame,
                 id_cols: Sequence[str], base_year: str, current_year: str,
                 target: str) -> DataFrame:
    """Write the seven results under ``target``; return rows written per output.

    The long observations feed every output, so they are kept (memory,
    spilling to disk) for the run; each output replaces its earlier folder.
    """
    obs = rep.observations_long(wide, id_cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        enriched = rep.enrich_entities(obs, register)
        coded = rep.attach_codelist(obs, codes)
        outputs = {
            "observations_long": obs,
            "reporting_completeness": rep.reporting_completeness(obs, base_year, current_year),
            "enrich_entities": enriched,
            "multi_grain_totals": rep.multi_grain_totals(enriched),
            "region_share": rep.region_share(enriched),
            "attach_codelist": coded,
            "hierarchy_rollup": rep.hierarchy_rollup(coded, codes),
        }
        counts = []
        for name, df in outputs.items():
            path = write_report(df, f"{target}/{name}")
            counts.append((name, spark.read.parquet(path).count()))
    finally:
        obs.unpersist()
    return spark.createDataFrame(counts, "output string, row_count bigint")
