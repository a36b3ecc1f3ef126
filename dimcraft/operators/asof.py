"""As-of join: attach to each row the version of its key valid at the row's time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimcraft.operators.segments import assign_segments, by_heat, forward_fill
from dimcraft.spec import CdcSpec, SkewPolicy

FAR_FUTURE = datetime(9999, 12, 31)


def asof_attach(left: DataFrame, versions: DataFrame, key: str, ts: str, cols: list[str],
                skew: SkewPolicy = SkewPolicy()) -> DataFrame:
    """Each ``left`` row with ``_v``: the version of its key valid at ``ts`` (NULL when none).

    Versions and left rows are merged into one time-ordered stream per key and
    the latest version start at or before each row's time is carried forward
    (a forward fill, split into time segments for hot keys).  The carried
    version matches when the row's time is before its end.  Cost is linear in
    rows plus versions per key; no pairs of rows and versions are formed.
    Among versions starting at the same instant the longest is carried, so a
    zero-length version never matches.
    """
    vtype = F.struct(F.col("valid_from"), F.col("valid_to"), *[F.col(c) for c in cols])
    lcols = left.columns
    l = left.select(F.col(key).alias("_k"), F.col(ts).alias("_t"), F.lit(1).alias("_kind"),
                    F.struct(*lcols).alias("_l"), F.lit(None).cast(versions.select(vtype.alias("v")).schema["v"].dataType)
                    .alias("_v"))
    v = versions.select(F.col(key).alias("_k"), F.col("valid_from").alias("_t"), F.lit(0).alias("_kind"),
                        F.lit(None).cast(left.select(F.struct(*lcols).alias("l")).schema["l"].dataType).alias("_l"),
                        vtype.alias("_v"))
    spec = CdcSpec(keys=("_k",), attrs=("_v",), op="_kind", source_ts="_t", ingest_ts="_t", skew=skew)
    end = F.coalesce(F.col("_v.valid_to"), F.lit(FAR_FUTURE).cast("timestamp"))

    def build(stream: DataFrame, segmented: bool, spec: CdcSpec) -> DataFrame:
        seg = assign_segments(stream, spec, segmented)
        filled = forward_fill(seg, spec, [F.col("_t"), F.col("_kind"), end], segmented)
        return filled.drop("_seg") if segmented else filled
    rows = by_heat(l.unionByName(v), spec, build).filter(F.col("_kind") == 1)
    valid = F.col("_v").isNotNull() & (F.col("_v.valid_to").isNull() | (F.col("_t") < F.col("_v.valid_to")))
    return rows.select(*[F.col(f"_l.{c}").alias(c) for c in lcols], F.when(valid, F.col("_v")).alias("_v"))
