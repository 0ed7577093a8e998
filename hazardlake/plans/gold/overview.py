"""Cross-source aggregates by watched region, grid cell and hexagon."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.geo import cell_corner
from hazardlake.functions.hexgrid import hexagon, hexagon_centre
from hazardlake.functions.times import utc_day
from hazardlake.operators.regions import with_region_ids
from hazardlake.plans.gold.disasters import SEVERE_ALERT_LEVELS
from hazardlake.plans.gold.observations import KINDS, CleanSources, is_kind
from hazardlake.plans.gold.quakes import SIGNIFICANT_MAGNITUDE
from hazardlake.plans.silver.feeds import level_rank
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake

# Hexagons about 30 km across.
DEFAULT_RESOLUTION = 8

_KIND_COUNTS = [f"{kind}s" for kind in KINDS]


def compute_regional_kpis(observations: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute KPIs per region and day, per region and per day, with exact distinct counts at each level.

    Regions overlap, so a plain rollup would double-count observations in the daily totals. Those totals
    use only the row for each observation's first region.
    """
    measure = F.col("measure")
    is_relevant = (
        is_kind("detection")
        | is_kind("position")
        | (is_kind("quake") & (measure >= SIGNIFICANT_MAGNITUDE))
        | (is_kind("update") & (measure >= level_rank(F.lit(SEVERE_ALERT_LEVELS[0]))))
    )
    regional_observations = with_region_ids(
        observations.filter(is_relevant), regions
    ).select(
        "kind",
        F.when(is_kind("position") | is_kind("update"), F.col("entity_id")).alias(
            "counted_once"
        ),
        F.when(is_kind("detection"), measure).alias("power"),
        utc_day("at").alias("kpi_date"),
        F.posexplode("region_ids").alias("region_no", "region_id"),
    )
    level = F.col("level")
    grain = ("level", "region_id", "kpi_date")
    rollup_keys = {
        "region_id": F.when(level != "day", F.col("region_id")),
        "kpi_date": F.when(level != "region", F.col("kpi_date")),
    }
    entity_totals = (
        regional_observations.withColumn(
            "level", F.explode(F.lit(["region_day", "region", "day"]))
        )
        .filter((level != "day") | (F.col("region_no") == 0))
        .withColumns(rollup_keys)
        .groupBy(*grain, "kind", "counted_once")
        .agg(F.count("*").alias("observations"), F.sum("power").alias("power"))
    )

    def count_observations(kind: str) -> Column:
        return F.sum(F.when(is_kind(kind), F.col("observations")).otherwise(0))

    return entity_totals.groupBy(*grain).agg(
        count_observations("detection").alias("fire_detections"),
        F.sum("power").alias("frp_sum"),
        count_observations("quake").alias("significant_quakes"),
        F.count_if(is_kind("position")).alias("vessels"),
        F.count_if(is_kind("update")).alias("alerted_disasters"),
    )


def compute_cell_coverage(observations: DataFrame) -> DataFrame:
    """Return each 1-degree cell's south-west corner, observation counts by kind, and number of distinct kinds."""
    south, west = cell_corner("cell")
    return _count_kinds(observations, "cell").select(
        "cell",
        south.alias("min_lat"),
        west.alias("min_lon"),
        *_KIND_COUNTS,
        _source_count(),
    )


def build_hexagon_pyramid(
    observations: DataFrame, resolution: int, coarsest: int
) -> DataFrame:
    """Count observations by kind and containing hexagon at each resolution from `coarsest` to `resolution`."""
    if not 0 <= coarsest <= resolution:
        raise ValueError("The coarsest resolution must lie between 0 and the finest")
    cells = F.array(*map(hexagon, range(coarsest, resolution + 1)))
    indexed = observations.select(
        "kind", F.posexplode(cells).alias("steps_down", "hexagon")
    )
    totals = _count_kinds(
        indexed.withColumn("resolution", coarsest + F.col("steps_down")),
        "resolution",
        "hexagon",
    )
    return _with_centres(totals.select("*", _source_count()))


def region_daily_kpis(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the dashboard's metric table: fires, quakes, vessels and disasters per region and day."""
    observations = CleanSources.from_inputs(spark, data_dir).observations()
    kpis = compute_regional_kpis(
        observations, read_input(spark, data_dir, "watch_region")
    )
    return Lake(spark, lake_dir).publish("gold", "region_daily_kpis", kpis)


def spatial_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources cover each cell of the common 1-degree grid."""
    return compute_cell_coverage(
        CleanSources.from_inputs(spark, data_dir).observations()
    )


def hexagon_spatial_key(
    spark: SparkSession, data_dir: str, *, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Index each observation by hexagon, adding that cell's centre and the cell at the next coarser resolution."""
    observations = CleanSources.from_inputs(spark, data_dir).observations()
    points = observations.select(
        "kind", "entity_id", F.col("at").alias("event_time"), "lat", "lon"
    )
    parent = hexagon(resolution - 1) if resolution else F.lit(None).cast("bigint")
    keys = {
        "resolution": F.lit(resolution),
        "hexagon": hexagon(resolution),
        "parent_hexagon": parent,
    }
    return _with_centres(points.withColumns(keys))


def hexagon_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    resolution: int = DEFAULT_RESOLUTION,
    coarsest: int = 4,
) -> DataFrame:
    """Count each source's observations per hexagon at several resolutions, for a zoomable map."""
    return build_hexagon_pyramid(
        CleanSources.from_inputs(spark, data_dir).observations(), resolution, coarsest
    )


def _with_centres(df: DataFrame) -> DataFrame:
    return df.withColumn("centre", hexagon_centre("hexagon")).select(
        *df.columns, "centre.*"
    )


def _count_kinds(observations: DataFrame, *keys: str) -> DataFrame:
    counts = [
        F.count_if(is_kind(kind)).alias(name)
        for kind, name in zip(KINDS, _KIND_COUNTS, strict=True)
    ]
    return observations.groupBy(*keys).agg(*counts)


def _source_count() -> Column:
    return sum((F.col(name) > 0).cast("int") for name in _KIND_COUNTS).alias(
        "source_count"
    )
