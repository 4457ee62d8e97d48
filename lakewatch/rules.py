"""The per-sensor rule set and the Column expressions made from it.

A rule says, for one sensor kind (matched exactly: case, spaces and Unicode
matter), which unit is canonical, which values are valid (inclusive range)
and which valid values are anomalous (strictly below ``anomaly_below`` or
strictly above ``anomaly_above``; a NULL bound never fires).

Rules are configuration.  A rule set of up to ``MAX_INLINE_RULES`` kinds is
compiled into ``CASE`` expressions, so validation and flagging stay inside
whole-stage code generation with no join.  A larger rule table is attached
with an equi-join on the sensor kind instead (broadcast while it is small
enough, a shuffle join beyond that), which gives the same columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewatch.schemas import RULES_SCHEMA

# Above this many kinds the rules are joined rather than compiled into CASE chains.
MAX_INLINE_RULES = 64
# Joined rule tables up to this many rows are broadcast; larger ones are shuffled.
MAX_BROADCAST_RULES = 200_000

# Names of the rule columns attached to readings by ``with_rule``.
RULE_UNIT = "_rule_unit"
RULE_MIN = "_rule_valid_min"
RULE_MAX = "_rule_valid_max"
RULE_BELOW = "_rule_anomaly_below"
RULE_ABOVE = "_rule_anomaly_above"
RULE_COLUMNS = [RULE_UNIT, RULE_MIN, RULE_MAX, RULE_BELOW, RULE_ABOVE]


@dataclass(frozen=True)
class Rule:
    sensor: str
    unit: str
    valid_min: float
    valid_max: float
    anomaly_below: Optional[float] = None
    anomaly_above: Optional[float] = None


# The three sensor kinds of the original deployment, for callers without a rule table.
DEFAULT_RULES = (
    Rule("temperature", "C", 15.0, 45.0, None, 35.0),
    Rule("humidity", "%", 30.0, 95.0, None, 90.0),
    Rule("pressure", "hPa", 980.0, 1040.0, 990.0, 1030.0),
)


class RuleSet:
    """Rules keyed by exact sensor kind.

    Build it with ``RuleSet(rules)`` from Python values or with
    ``RuleSet.from_table(df)`` from a rule table.  ``from_table`` reads at
    most ``MAX_INLINE_RULES + 1`` rows to the driver; a larger table is
    kept as a DataFrame and joined.
    """

    def __init__(self, rules: Iterable[Rule] = DEFAULT_RULES, table: Optional[DataFrame] = None):
        self.rules = tuple(rules)
        self.table = table
        kinds = [r.sensor for r in self.rules]
        if len(set(kinds)) != len(kinds):
            raise ValueError("a sensor kind has more than one rule")

    @classmethod
    def from_table(cls, table: DataFrame) -> "RuleSet":
        table = table.select(*[F.col(f.name).cast(f.dataType) for f in RULES_SCHEMA.fields])
        head = table.limit(MAX_INLINE_RULES + 1).collect()
        if len(head) > MAX_INLINE_RULES:
            if table.groupBy("sensor").count().filter("count > 1").limit(1).count():
                raise ValueError("a sensor kind has more than one rule")
            return cls(rules=(), table=table)
        return cls(Rule(r.sensor, r.unit, r.valid_min, r.valid_max, r.anomaly_below, r.anomaly_above)
                   for r in head)

    @property
    def inline(self) -> bool:
        return self.table is None

    def get(self, sensor: str) -> Rule:
        found = self.rules
        if not self.inline:
            found = [Rule(*r) for r in self.table.filter(F.col("sensor") == sensor).collect()]
        for r in found:
            if r.sensor == sensor:
                return r
        raise ValueError(f"unknown sensor kind {sensor!r}")

    def require(self, sensor) -> None:
        """Raise ValueError unless ``sensor`` is exactly one of the rule kinds."""
        if not isinstance(sensor, str):
            raise ValueError(f"sensor must be a string, not {sensor!r}")
        self.get(sensor)

    def sensor_frame(self, spark) -> DataFrame:
        """One row per rule kind, column ``sensor``."""
        if not self.inline:
            return self.table.select("sensor")
        return spark.createDataFrame([(s,) for s in [r.sensor for r in self.rules]], "sensor string")

    def _case(self, sensor: Column, field: str) -> Column:
        expr = None
        for r in self.rules:
            v = getattr(r, field)
            lit = F.lit(v).cast("string" if field == "unit" else "double")
            expr = F.when(sensor == r.sensor, lit) if expr is None else expr.when(sensor == r.sensor, lit)
        if expr is None:
            return F.lit(None).cast("string" if field == "unit" else "double")
        return expr

    def with_rule(self, df: DataFrame, sensor_col: str) -> DataFrame:
        """Attach the rule of each row's sensor kind as ``_rule_*`` columns (NULL when it has none)."""
        if self.inline:
            s = F.col(sensor_col)
            return df.withColumns({
                RULE_UNIT: self._case(s, "unit"),
                RULE_MIN: self._case(s, "valid_min"),
                RULE_MAX: self._case(s, "valid_max"),
                RULE_BELOW: self._case(s, "anomaly_below"),
                RULE_ABOVE: self._case(s, "anomaly_above"),
            })
        rules = self.table.select(
            F.col("sensor").alias("_rule_sensor"),
            F.col("unit").alias(RULE_UNIT), F.col("valid_min").alias(RULE_MIN),
            F.col("valid_max").alias(RULE_MAX), F.col("anomaly_below").alias(RULE_BELOW),
            F.col("anomaly_above").alias(RULE_ABOVE))
        if self.table.count() <= MAX_BROADCAST_RULES:
            rules = F.broadcast(rules)
        return (df.join(rules, F.col(sensor_col) == F.col("_rule_sensor"), "left")
                .drop("_rule_sensor"))

    # Expressions over rows that carry the ``_rule_*`` columns.

    @staticmethod
    def known() -> Column:
        """The row's sensor kind has a rule."""
        return F.col(RULE_MIN).isNotNull()

    @staticmethod
    def in_range(value: Column) -> Column:
        """value is neither NULL nor NaN and lies in the inclusive valid range (NULL when unknown)."""
        return (~F.isnan(value)) & value.between(F.col(RULE_MIN), F.col(RULE_MAX))

    @staticmethod
    def valid(value: Column) -> Column:
        """Known sensor with a value in range; never NULL."""
        return F.coalesce(RuleSet.known() & RuleSet.in_range(value), F.lit(False))

    @staticmethod
    def anomalous(value: Column) -> Column:
        """Strictly outside the anomaly bounds; a NULL bound never fires.  Apply to valid rows."""
        below = F.coalesce(value < F.col(RULE_BELOW), F.lit(False))
        above = F.coalesce(value > F.col(RULE_ABOVE), F.lit(False))
        return below | above
