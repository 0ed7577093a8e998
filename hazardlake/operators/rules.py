"""Alert rule versioning and evaluation against readings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.functions.columns import finite_or_null
from hazardlake.functions.text import trim_to_null
from hazardlake.operators.dedup import greatest_per_key
from hazardlake.operators.lookups import choose_join_hint, materialize_lookup
from hazardlake.operators.regions import (
    box_contains_point,
    box_tiles,
    point_tile,
    region_boxes,
)
from hazardlake.sources.scratch import checkpoint

DIRECTIONS = ("above", "below")

# A scope is a numeric join key: a map tile, this sentinel for global rules, or a lower value for a station.
_GLOBAL_TILE = -1


def get_current_rules(rule_log: DataFrame) -> DataFrame:
    """Return the latest version of each rule, excluding rules whose latest version is a delete."""
    return greatest_per_key(rule_log, ["alert_rule_id"], ["row_version"]).filter(
        ~F.col("is_deleted")
    )


def build_rule_history(rule_log: DataFrame) -> DataFrame:
    """Add each version's validity interval, from its `changed_at` to the earliest one of any higher version."""
    higher_versions_window = (
        Window.partitionBy("alert_rule_id")
        .orderBy(F.desc("row_version"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    validity_cols = {
        "valid_from": F.col("changed_at"),
        "valid_to": F.min("changed_at").over(higher_versions_window),
    }
    return rule_log.distinct().withColumns(validity_cols)


def normalise_rules(rules: DataFrame) -> DataFrame:
    """Normalise rule fields the same way as cleaned readings so that they can be compared."""
    return rules.withColumns(
        {
            "station_id": F.upper(trim_to_null("station_id")),
            "metric": F.lower(trim_to_null("metric")),
            "direction": F.lower(trim_to_null("direction")),
            "threshold": finite_or_null("threshold"),
        }
    )


def evaluate_rules(
    readings: DataFrame, rules: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return one row per reading and applicable rule for its metric, with `rule`, `margin` and `is_breached`.

    Station, region and global rules are all evaluated; none overrides another.
    `readings` may be a streaming DataFrame.
    """
    value = F.col("value")
    threshold = F.col("rule.threshold")
    is_upper_limit = F.col("rule.direction") == "above"
    scoped_readings = readings.filter(value.isNotNull()).withColumn(
        "_scope", F.explode(F.array(*_reading_scopes()))
    )
    pairs = scoped_readings.join(
        materialize_lookup(_rules_by_scope(rules, regions)), "_scope"
    )
    pairs = pairs.filter(_rule_applies(F.col("rule"), F.col("_box"))).select(
        *readings.columns, "rule"
    )
    return pairs.filter(F.col("rule.metric") == F.col("metric")).withColumns(
        {
            "margin": F.when(is_upper_limit, value - threshold).otherwise(
                threshold - value
            ),
            "is_breached": F.when(is_upper_limit, value >= threshold).otherwise(
                value <= threshold
            ),
        }
    )


def with_min_thresholds(
    readings: DataFrame,
    rules: DataFrame,
    regions: DataFrame,
    metrics: Mapping[str, str],
) -> DataFrame:
    """Add a threshold column for each entry in `metrics`, which maps column names to rule metrics.

    Each column holds the minimum threshold of the metric's applicable "above" rules, or null. Rules are joined as
    one array per scope, so readings are never duplicated, and are not shuffled as long as the rules can be broadcast.
    """
    is_upper_limit = (F.col("rule.direction") == "above") & F.col("rule.metric").isin(
        *metrics.values()
    )
    scoped_rules = checkpoint(_rules_by_scope(rules, regions).filter(is_upper_limit))
    rule_struct = F.struct("rule.metric", "rule.threshold", "rule.station_id", "_box")
    lookup = (
        scoped_rules.groupBy("_scope")
        .agg(F.collect_list(rule_struct))
        .hint(choose_join_hint(scoped_rules.count()))
    )

    joined, rule_cols = readings, []
    for i, scope in enumerate(_reading_scopes()):
        rule_cols.append(f"_ceilings{i}")
        joined = joined.join(
            lookup.toDF(f"_scope{i}", rule_cols[-1]),
            F.col(f"_scope{i}") == scope,
            "left",
        )

    def min_threshold(metric: str) -> Column:
        def is_applicable(rule: Column) -> Column:
            return (rule["metric"] == metric) & _rule_applies(rule, rule["_box"])

        return F.least(
            *(
                F.array_min(F.filter(name, is_applicable)["threshold"])
                for name in rule_cols
            )
        )

    return joined.select(
        *readings.columns,
        *(min_threshold(metric).alias(name) for name, metric in metrics.items()),
    )


def _rules_by_scope(rules: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each active, valid `rule`, normalised, with its region's `_box`, keyed by its most specific `_scope`."""
    scopes = (
        F.when(F.isnotnull("station_id"), F.array(_station_scope()))
        .when(F.isnotnull("box"), box_tiles(F.col("box")))
        .otherwise(F.array(F.lit(_GLOBAL_TILE)))
    )
    return (
        normalise_rules(rules)
        .filter("active AND NOT is_deleted AND threshold IS NOT NULL")
        .filter(F.col("direction").isin(*DIRECTIONS))
        .join(region_boxes(regions), "region_id", "left")
        .filter("region_id IS NULL OR box IS NOT NULL")
        .select(F.explode(scopes), F.struct(*rules.columns), "box")
        .toDF("_scope", "rule", "_box")
    )


def _station_scope() -> Column:
    return _GLOBAL_TILE - 1 - F.shiftrightunsigned(F.xxhash64("station_id"), 2)


def _reading_scopes() -> list[Column]:
    # Spark does not use a literal as a hash join key, so the global scope is wrapped in an expression.
    return [
        _station_scope(),
        point_tile(),
        F.greatest(_station_scope(), F.lit(_GLOBAL_TILE)),
    ]


def _rule_applies(rule: Column, box: Column) -> Column:
    matches_station = rule["station_id"].isNull() | (
        rule["station_id"] == F.col("station_id")
    )
    return matches_station & (box.isNull() | box_contains_point(box))
