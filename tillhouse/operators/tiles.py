"""Exact ``ntile`` without a full sort or a single-partition window over the input.

Only the boundary rows (the first row of each tile) need to be found; all other rows are assigned a
tile by comparison. Boundaries are located in four counting passes, shared across rankings:

1. Count rows per band (a narrow range of values) to find the bands that contain a tile boundary.
2. Count the rows in those bands per exact value and key band. This splits up heavily skewed values
   that are shared by a large fraction of the rows.
3. Subdivide the resulting cells between their own minimum and maximum key, in case the keys are
   clustered far from an outlier.
4. Sort the rows in the few remaining cells.

Passes 2 and 3 are skipped when no group has more than ``key_bands`` rows. Everything runs as a
single SQL query, so it can also be used as a view definition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tillhouse.sources.scratch import materialise

# Bands are logarithmic, with a relative width of 0.1%. There are fewer than 150,000 bands
# regardless of the value distribution.
_BANDS_PER_LOG_UNIT = 1000
_IN_KEY_RANGE = (
    "coalesce(_key BETWEEN _lowest_key AND _highest_key, _key <=> _lowest_key)"
)
_MAX_BROADCAST_GROUPS = 10_000
_TOP_LEVEL = "struct(0L AS before, bigint(NULL) AS whole)"


@dataclass(frozen=True)
class NtileRanker:
    """Assigns tile numbers for multiple rankings; the first tiles get one remainder row each.

    Each equals ``ntile(tiles) OVER (PARTITION BY by ORDER BY value NULLS FIRST, key NULLS LAST)``.

    Attributes:
        rankings: maps each output column to a numeric SQL expression. Negate it to rank descending.
        key: the numeric tie-breaker column, unique within a group.
        by: the columns to group by; nulls form their own group.
        key_bands: the number of cells each pass splits tied rows into. Does not affect the result.
    """

    rankings: Mapping[str, str]
    key: str
    tiles: int
    by: Sequence[str] = ()
    key_bands: int = 100_000

    def apply(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with one tile column added per ranking."""
        df = materialise(df)
        sizes_df = df.groupBy(*self.by).count()
        num_groups, max_group_size = sizes_df.agg(
            count("*"), zeroifnull(F.max("count"))
        ).first()
        return df.sparkSession.sql(
            self.sql("{rows}", num_groups, max_group_size), rows=df
        )

    def sql(self, source: str, groups: int, max_group_size: float = inf) -> str:
        """Build the query that adds the tile columns. It scans ``source`` up to five times.

        Args:
            groups: the number of groups. Each pass yields fewer than ``tiles`` rows per ranking
                and group, which are broadcast unless there are too many groups.
            max_group_size: the row count of the largest group, if known.
        """
        hint = "/*+ BROADCAST(found) */" if groups <= _MAX_BROADCAST_GROUPS else ""
        values = ", ".join(self.rankings.values())
        candidates_cte, key_passes = "in_bands", ""
        for cte in ("cells", "fine_cells") if max_group_size > self.key_bands else ():
            key_passes += f"""
                {cte} AS ({self._opening_parts_sql(candidates_cte, "_value", "_key_band")}),
                in_{cte} AS ({self._inside_sql(cte, "_value", hint)} AND {_IN_KEY_RANGE}),
            """
            candidates_cte = f"in_{cte}"
        # The last pass counts individual rows, so shuffle just once, by its window partition keys.
        return f"""
            WITH entries AS (
                SELECT {self._group}_ranking, _value, {self.key} AS _key,
                    {_band_sql("_value")} AS _band, {_TOP_LEVEL} AS _outer
                FROM {source} LATERAL VIEW posexplode(array({values})) AS _ranking, _value
            ),
            bands AS ({self._opening_parts_sql("entries", "_band")}),
            in_bands AS ({self._inside_sql("bands", "_band", hint)}),
            {key_passes}
            remaining AS (SELECT * FROM {candidates_cte} DISTRIBUTE BY {self._group}_ranking, _outer),
            opening_rows AS ({self._opening_parts_sql("remaining", "_value", "_key")}),
            openers AS ({self._openers_sql("opening_rows")})
            SELECT * EXCEPT (_openers), {self._tile_columns_sql()}
            FROM ({self._beside_openers_sql(source, hint)})
        """

    @property
    def _group(self) -> str:
        return "".join(f"{column}, " for column in self.by)

    def _inside_sql(self, buckets_cte: str, join_col: str, hint: str) -> str:
        """Build SQL that selects the rows in a pass's buckets and assigns equal-width key bands."""
        key_range = "greatest(double(_highest_key) - _lowest_key, 1)"
        return f"""
            SELECT {hint} own.* EXCEPT (_outer), found._outer,
                bigint((double(_key) - _lowest_key) / {key_range} * {self.key_bands}) AS _key_band
            FROM {self._join_sql("entries", buckets_cte, ["_ranking", join_col])}
        """

    def _opening_parts_sql(
        self, source: str, value_col: str, key_col: str | None = None
    ) -> str:
        """Build SQL for one pass: count rows per bucket and keep the buckets with a tile boundary.

        ``_outer`` locates a bucket in its ranking: ``before`` is its row offset and ``whole`` is
        the total row count. Input rows inherit it from their parent bucket in the previous pass.
        """
        bucket_cols = f"{value_col}, {key_col}" if key_col else value_col
        order_by = f"{value_col} NULLS FIRST" + (
            f", {key_col} NULLS LAST" if key_col else ""
        )
        partition_by = f"{self._group}_ranking, _outer"
        return f"""
            WITH counted AS (
                SELECT {partition_by}, {bucket_cols}, count(*) AS _size,
                    min(_key) AS _lowest_key, max(_key) AS _highest_key
                FROM {source}
                GROUP BY {partition_by}, {bucket_cols}
            ),
            placed AS (
                SELECT * EXCEPT (_outer), struct(
                    _outer.before + sum(_size) OVER (PARTITION BY {partition_by} ORDER BY {order_by})
                        - _size AS before,
                    coalesce(_outer.whole, sum(_size) OVER (PARTITION BY {partition_by})) AS whole
                ) AS _outer
                FROM counted
            )
            SELECT * FROM placed
            WHERE {self._tile_sql("_outer.before")} < {self._tile_sql("_outer.before + _size")}
        """

    def _tile_sql(self, rank: str) -> str:
        """Build the SQL expression that maps a one-based rank to its tile number."""
        size = f"(_outer.whole DIV {self.tiles})"
        remainder = f"(_outer.whole % {self.tiles})"
        large_tile_index = f"({rank} - 1) DIV ({size} + 1)"
        small_tile_index = f"({rank} - 1 - {remainder}) DIV greatest({size}, 1)"
        return f"1 + greatest({large_tile_index}, {small_tile_index}, 0)"

    def _openers_sql(self, boundary_cte: str) -> str:
        """Build SQL that pivots each ranking's boundaries (from tile 2) into one row per group."""
        boundary = f"min({_order_sql('_value', '_key')})"
        boundaries = ", ".join(
            f"{boundary} FILTER (WHERE _ranking = {ranking} AND _tile = {tile}) AS {name}_{tile}"
            for ranking, name in enumerate(self.rankings)
            for tile in range(2, self.tiles + 1)
        )
        return f"""
            SELECT {self._group}struct({boundaries}) AS _openers
            FROM (SELECT *, {self._tile_sql("_outer.before + 1")} AS _tile FROM {boundary_cte})
            GROUP BY ALL
        """

    def _beside_openers_sql(self, source: str, hint: str) -> str:
        if not self.by:
            return f"SELECT *, (SELECT _openers FROM openers) AS _openers FROM {source}"
        return f"SELECT {hint} own.*, _openers FROM {self._join_sql(source, 'openers', [], 'LEFT')}"

    def _tile_columns_sql(self) -> str:
        """Build a CASE per ranking that picks the last tile starting at or before the row."""

        def build_case(name: str, value: str) -> str:
            cases = (
                f"WHEN _openers.{name}_{tile} <= {_order_sql(value, self.key)} THEN {tile}"
                for tile in range(self.tiles, 1, -1)
            )
            return f"CASE {' '.join(cases)} ELSE 1 END AS {name}"

        return ", ".join(
            build_case(name, value) for name, value in self.rankings.items()
        )

    def _join_sql(
        self, left: str, right: str, on: Sequence[str], how: str = "INNER"
    ) -> str:
        condition = " AND ".join(
            f"own.{column} <=> found.{column}" for column in (*self.by, *on)
        )
        return f"{left} AS own {how} JOIN {right} AS found ON {condition}"


def _order_sql(value: str, key: str) -> str:
    """Build a struct sort key that matches the ranking order: null values first, null keys last."""
    return f"struct({value} AS value, {key} IS NULL AS keyless, {key} AS key)"


def _band_sql(value: str) -> str:
    return f"bigint(signum({value}) * log1p(abs({value})) * {_BANDS_PER_LOG_UNIT})"
