"""A versioned Parquet table with exactly-once upserts across job restarts."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from tallyhouse.operators.aggregates import greatest_per_key
from tallyhouse.operators.skew import join_lookup
from tallyhouse.session import temporary_checkpoints
from tallyhouse.sources.receipts import FILE_MANIFEST_SCHEMA
from tallyhouse.sources.runs import (
    FILES,
    REJECTED,
    TABLE,
    Run,
    list_completed_runs,
    iter_runs_newest_first,
    start_next_run,
    start_run,
)
from tallyhouse.storage import Location

CombineFn = Callable[[DataFrame], DataFrame]

_VERSION_PREFIX = "version"


class VersionedTable:
    """A merge-on-read table with one row per key, stored as run directories under `folder`. Assumes a single writer.

    An upsert writes only its own rows. Readers combine versions with `merge`, which must reduce to one row per key
    regardless of how rows are batched, or by default take the latest row per key. After `max_changes` versions, the
    next upsert compacts the recent ones, including an older one only once they reach half its size. Write amplification
    is therefore logarithmic in table size. One marker commits a version's rows, quarantine and file manifest together.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: object,
        schema: StructType,
        key: Sequence[str],
        merge: CombineFn | None = None,
        max_changes: int = 8,
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.schema = schema
        self.key = list(key)
        self.merge = merge
        self.max_changes = max_changes
        self._latest = next(
            iter_runs_newest_first(spark, folder, _VERSION_PREFIX), None
        )
        # `live` lists the name and size in bytes of each version that readers need, oldest first.
        self._notes = (
            self._latest.saved_notes()
            if self._latest
            else {"delivery": None, "live": []}
        )

    @property
    def last_delivery(self) -> str | None:
        return self._notes["delivery"]

    def deliveries(self) -> list[str]:
        """Return the names of all applied deliveries, oldest first."""
        return [
            version.saved_notes()["delivery"]
            for version in list_completed_runs(self.spark, self.folder, _VERSION_PREFIX)
        ]

    def receipts(self) -> DataFrame | None:
        """Return the latest version's file manifest. Only applies to tables whose upserts provide one."""
        return self._latest and self._latest.read_table(FILES, FILE_MANIFEST_SCHEMA)

    def read(self) -> DataFrame:
        """Read the table as of its latest committed version."""
        version_dfs = self._rows_of(self._notes["live"])
        return (
            self._combined(version_dfs)
            if version_dfs
            else self.spark.createDataFrame([], self.schema)
        )

    def quarantined(self) -> DataFrame:
        """Read the quarantined rows from all applied deliveries that wrote a quarantine."""
        folders = (
            version.folder / REJECTED
            for version in list_completed_runs(self.spark, self.folder, _VERSION_PREFIX)
        )
        return self.spark.read.parquet(
            *[str(folder) for folder in folders if folder.exists()]
        )

    def with_stored(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Union `df` with the stored rows that match it on `join_keys`. Requires a full table scan."""
        if not self._latest:
            return df
        # Wrap the keys in a struct to make the join null-safe.
        key_struct = struct(*join_keys).alias("_key")
        matched_df = join_lookup(
            self.read().select("*", key_struct),
            df.select(key_struct).distinct(),
            ["_key"],
            "left_semi",
        )
        return df.unionByName(matched_df.select(*df.columns))

    def upsert(
        self,
        delivery: str,
        df: DataFrame,
        faulty: DataFrame | None = None,
        manifest: DataFrame | None = None,
    ) -> None:
        """Upsert `df` and quarantine `faulty`.

        If given, `manifest` replaces the previous file manifest, and the caller must exclude data already applied.
        Otherwise, the upsert is skipped if `delivery` matches the last one, as when a restarted stream replays a batch.
        """
        if manifest is None and delivery == self.last_delivery:
            return
        live_versions = self._notes["live"]
        n_retained = self._n_kept()
        with temporary_checkpoints(), self._new_version() as version:
            df = df.select(*self.schema.names)
            if self.merge:
                df = self.merge(df)
            if dfs_to_compact := self._rows_of(live_versions[n_retained:]):
                df = self._combined([*dfs_to_compact, version.cache(df)])
            version.write_table(df)
            if faulty is not None:
                version.quarantine(faulty)
            if manifest is not None:
                version.write_table(manifest.hint("rebalance"), FILES)
            new_entry = [version.folder.name, (version.folder / TABLE).size()]
            version.notes = {
                "delivery": delivery,
                "live": [*live_versions[:n_retained], new_entry],
            }
        self._latest, self._notes = version, version.notes

    def _new_version(self) -> Run:
        return (
            start_next_run(self._latest.folder)
            if self._latest
            else start_run(self.spark, str(self.folder), _VERSION_PREFIX)
        )

    def _n_kept(self) -> int:
        """Return how many of the oldest live versions the next upsert excludes from compaction."""
        sizes = [n_bytes for _, n_bytes in self._notes["live"]]
        if len(sizes) <= self.max_changes:
            return len(sizes)
        return next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])),
            len(sizes),
        )

    def _rows_of(self, versions: Sequence[Sequence]) -> list[DataFrame]:
        return [
            Run(self.spark, self.folder / name).read_table(schema=self.schema)
            for name, _ in versions
        ]

    def _combined(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        base_df, *delta_dfs = version_dfs
        if not delta_dfs:
            return base_df
        if self.merge:
            return self.merge(reduce(DataFrame.unionByName, version_dfs))
        numbered_dfs = (
            df.withColumn("_version", lit(i)) for i, df in enumerate(delta_dfs)
        )
        latest_df = greatest_per_key(
            reduce(DataFrame.unionByName, numbered_dfs), self.key, ["_version"]
        ).drop("_version")
        key_struct = struct(*self.key).alias("_key")
        unchanged_df = base_df.select("*", key_struct).join(
            latest_df.select(key_struct), "_key", "left_anti"
        )
        return unchanged_df.drop("_key").unionByName(latest_df)
