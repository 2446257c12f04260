"""The partitioned Parquet store of raw logs and rollup states.

Layout under ``root``::

    operation_logs/write=<id>/batch=<id>/period=<month>/tenant_bucket=<b>/part-*.parquet
    internal/<state table>/write=<id>/batch=<id>/period=<day|month>/tenant_bucket=<b>/...
    _snapshots/<number>.json                              which of these are live
    quarantine/batch=<id>/...                             malformed CSV lines
    load_reports/batch=<id>/...                           per-file load reports
    held_lines/batch=<id>/...                             lines of a load that may still be corrected

* ``tenant_bucket`` (a hash of ``project_id``) and ``period`` let readers of
  one tenant and time range prune whole directories. State tables are far
  smaller than the raw table (one row per key and bucket, not per
  operation), so they get their own, smaller bucket count
  (``state_buckets``, one by default): their files are sorted by tenant,
  and Parquet row-group statistics skip the other tenants inside a file.
  Raise it when a state table's day holds many gigabytes.
* Every change writes new folders and then switches all tables at once to a
  snapshot that lists them (see :mod:`oplens.sources.snapshots`). Writing a
  batch id again replaces the batch as a whole, even if the new rows fill fewer
  partitions or there are none: stream replays and corrected loads leave just
  the new rows.
* Maintenance rewrites only partitions with something to expire or to fold, so
  a second run changes nothing. What no snapshot in use reads is deleted by
  ``purge``, which touches only folders that this object has written itself.
* Batch ids start with a letter and hold letters, digits, dots, dashes and
  underscores (for example ``stream-12`` or ``load-20400215``). States of a
  folded batch are part of others, so writing it again raises an error, unless
  the caller says that it replays the same rows: then there is nothing to do.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oplens.functions import columns as C
from oplens.functions import states as S
from oplens.operators import rollups as R
from oplens.operators.retention import oldest_kept_period
from oplens.schema import LOG_COLUMNS, LOG_SCHEMA, LOG_TABLE, RAW_TTL, ROLLUPS, RollupSpec
from oplens.sources.snapshots import Folder, Part, Snapshot, Snapshots

PARTITION_FIELDS = [
    T.StructField("batch", T.StringType(), True),
    T.StructField("period", T.DateType(), True),
    T.StructField("tenant_bucket", T.IntegerType(), True),
]
BATCH_ID = "[A-Za-z][A-Za-z0-9_.-]*"
#: Batches that hold folded states are named so.
FOLDED = "gen-"


def _state_schema(spec: RollupSpec, mode: str) -> T.StructType:
    fields = [T.StructField(k, T.TimestampNTZType() if k == "time_bucket" else T.StringType()) for k in spec.keys]
    kinds = {"measure": T.StringType()} | {f"{m.column}_q": T.BinaryType() for m in S.measures(spec)}
    fields += [T.StructField(c, kinds.get(c, T.LongType())) for c in S.state_columns(spec, mode)]
    return T.StructType(fields)


def run_concurrently(spark: SparkSession, writes: Sequence[Callable[[], object]]) -> None:
    """Run independent Spark jobs (writes to separate folders) from concurrent threads.

    Spark schedules the jobs side by side; the first failure is raised
    after all have finished. Threads inherit the caller's local properties
    and job tags (job group, description, scheduler pool), so cancelling
    the caller's job group cancels these jobs too.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.util import inheritable_thread_target
    with ThreadPoolExecutor(max_workers=max(len(writes), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(w)) for w in writes]
    for f in futures:
        f.result()


@dataclass
class Store:
    """A root folder with the raw log table and its rollup state tables.

    ``buckets`` is the number of tenant buckets of the raw table,
    ``state_buckets`` that of the state tables, ``mode`` the quantile state
    kind ('exact' values or bounded 'sketch'), ``k`` the sketch size.
    """

    spark: SparkSession
    root: str
    buckets: int = 16
    state_buckets: int = 1
    mode: str = S.EXACT
    k: int = S.DEFAULT_SKETCH_K
    max_records_per_file: int = 1_000_000
    rollups: tuple[RollupSpec, ...] = ROLLUPS
    _made: dict[tuple[str, str], list[Part]] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self._folder = Folder(self.spark, self.root)
        self.snapshots = Snapshots(self._folder)

    # -- tables and schemas ----------------------------------------------------

    def state_table(self, spec: RollupSpec) -> str:
        return f"internal/{spec.table}"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def reports_path(self) -> str:
        return f"{self.root}/load_reports"

    def held_path(self, batch_id: str) -> str:
        return f"{self.root}/held_lines/batch={batch_id}"

    def raw_schema(self) -> T.StructType:
        return T.StructType(list(LOG_SCHEMA.fields) + PARTITION_FIELDS)

    def state_schema(self, spec: RollupSpec) -> T.StructType:
        return T.StructType(list(_state_schema(spec, self.mode).fields) + PARTITION_FIELDS)

    # -- writing ---------------------------------------------------------------

    def _write(self, df: DataFrame, table: str, batch_id: str | None, period_of, sort_cols: Sequence[str],
               buckets: int, placed: bool = False) -> list[Part]:
        """Write rows as batch ``batch_id``, or as the batches named by their ``batch`` column, into a new folder.

        Rows are ``placed`` if each task already holds a range of periods and tenant buckets.
        """
        if batch_id is None:
            valid = F.when(F.col("batch").rlike(f"^{BATCH_ID}$"), F.col("batch"))
            df = df.withColumn("batch", valid.otherwise(F.raise_error(F.lit("batch ids must start with a letter"))))
        levels = ["period", "tenant_bucket"] if batch_id else ["batch", "period", "tenant_bucket"]
        out = df.select("*", period_of.alias("period"), C.tenant_bucket("project_id", buckets).alias("tenant_bucket"))
        write = uuid.uuid4().hex[:12]
        self._made[table, write] = []
        # REBALANCE lets AQE split a partition that one large tenant makes
        # skewed and merge small ones, so files stay evenly sized.
        spread = out if placed else out.hint("rebalance", *levels)
        writer = (spread.sortWithinPartitions(*levels, *sort_cols)
                  .write.option("maxRecordsPerFile", self.max_records_per_file).partitionBy(*levels))
        if table == LOG_TABLE:
            # Row groups without a request id are skipped; the filters adapt to the number of ids.
            writer = writer.options(**{"parquet.bloom.filter.enabled#request_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"})
        writer.parquet(f"{self.root}/{table}/write={write}" + (f"/batch={batch_id}" if batch_id else ""))
        found = self._folder.find(f"{table}/write={write}/*=*/*=*/*=*")
        self._made[table, write] = [Part(table, write, f.partition(f"write={write}/")[2]) for f in found]
        return list(self._made[table, write])

    def _write_raw(self, logs: DataFrame, batch_id: str | None) -> list[Part]:
        columns = LOG_COLUMNS if batch_id else [*LOG_COLUMNS, "batch"]
        return self._write(logs.select(*columns), LOG_TABLE, batch_id, C.month_of("timestamp"), ["project_id", "timestamp"], self.buckets)

    def _write_states(self, spec: RollupSpec, states: DataFrame, batch_id: str | None, placed: bool = False) -> list[Part]:
        return self._write(states, self.state_table(spec), batch_id, C.period_of("time_bucket", spec.period_unit), spec.keys,
                           self.state_buckets, placed)

    def _switch(self, added: Iterable[Part], dropped: Callable[[Snapshot, Part], bool], based_on: Iterable[Part] = (),
                folded: Iterable[Part] = ()) -> Snapshot:
        """Switch to a snapshot with ``added`` and without ``dropped`` parts; batches of ``folded`` ones are noted.

        Fails if a part that the change is based on is no longer live.
        """
        added, based_on = list(added), set(based_on)

        def change(now: Snapshot) -> Snapshot:
            if not based_on <= set(now.parts):
                raise RuntimeError(f"{self.root} was changed meanwhile; run this again")
            notes = {t: dict(b) for t, b in now.folded.items()}
            for p in folded:
                if not p.batch.startswith(FOLDED):
                    own = notes.setdefault(p.table, {})
                    own[p.batch] = max(p.period, own.get(p.batch, ""))
            parts = [p for p in now.parts if not dropped(now, p)] + added
            return replace(now, parts=tuple(parts), sizes=now.sizes | Counter(p.write for p in added), folded=notes)
        return self.snapshots.commit(change)

    def _is_folded(self, tables: Iterable[str], batches: Iterable[str], replay: bool) -> bool:
        """True if a replay has nothing to do; an error if new rows would be lost."""
        folded = self.snapshots.at().folded
        lost = [b for b in batches for t in tables if b in folded.get(t, {})]
        if lost and not replay:
            raise ValueError(f"batch {lost[0]!r} is part of others by now; load new rows under a new id")
        return bool(lost)

    def _append(self, batch_id: str | None, batches: Collection[str], replay: bool, tables: Collection[str],
                write: Callable[[], list[Part]]) -> None:
        if batch_id is not None and not re.fullmatch(BATCH_ID, batch_id):
            raise ValueError(f"batch id must start with a letter: {batch_id!r}")
        if self._is_folded(tables, [batch_id] if batch_id else batches, replay):
            return
        parts = write()
        named = {batch_id} if batch_id else {p.batch for p in parts} | set(batches)
        self._is_folded(tables, named, replay=False)
        self._switch(parts, lambda _, p: p.table in tables and p.batch in named)

    def append_raw(self, logs: DataFrame, batch_id: str | None, replay: bool = False) -> None:
        """Write one batch of raw rows (25 columns); replaces an earlier write of the same id."""
        self._append(batch_id, (), replay, [LOG_TABLE], lambda: self._write_raw(logs, batch_id))

    def append_states(self, spec: RollupSpec, states: DataFrame, batch_id: str | None, replay: bool = False) -> None:
        """Write the state rows one batch adds to a rollup.

        With ``batch_id=None`` the states carry a ``batch`` column and the
        rows of every batch are written in one job.
        """
        self._append(batch_id, (), replay, [self.state_table(spec)], lambda: self._write_states(spec, states, batch_id))

    def ingest_batch(self, logs: DataFrame, batch_id: str | None, replay: bool = False, batches: Collection[str] = ()) -> None:
        """One insert: raw rows plus the states it adds to all rollups, visible at once.

        With ``batch_id=None`` the rows carry a ``batch`` column, and many
        batches are written in one job; ``batches`` names those that may have no
        rows left. The raw rows are written first. The states are then built
        from the written files, of which each rollup reads only the columns it
        needs. They go to separate folders, so they are submitted as concurrent
        Spark jobs. Late rows simply add states to their old buckets; nothing
        is filtered by age.
        """
        def write() -> list[Part]:
            parts = self._write_raw(logs, batch_id)
            rows, extra = self._scan(LOG_TABLE, self.raw_schema(), parts), [] if batch_id else ["batch"]
            run_concurrently(self.spark, [lambda spec=spec: parts.extend(self._write_states(
                spec, R.build_states(rows, spec, self.mode, self.k, extra), batch_id)) for spec in self.rollups])
            return parts
        self._append(batch_id, batches, replay, [LOG_TABLE, *map(self.state_table, self.rollups)], write)

    def append_quarantine(self, lines: DataFrame, batch_id: str) -> None:
        """Keep malformed lines (with origin and reason) under their load's batch id, in place of earlier ones."""
        lines.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch={batch_id}")

    def append_report(self, report: DataFrame, batch_id: str) -> None:
        report.coalesce(1).write.mode("overwrite").parquet(f"{self.reports_path}/batch={batch_id}")

    def hold_lines(self, lines: DataFrame, batch_id: str) -> None:
        """Keep the parsed lines that a load has not stored, until they are corrected."""
        lines.write.mode("overwrite").parquet(self.held_path(batch_id))

    # -- reading -------------------------------------------------------------------

    def _scan(self, table: str, schema: T.StructType, parts: Collection[Part], snapshot: Snapshot | None = None) -> DataFrame:
        """The rows of some parts; without a snapshot, of a whole write that is not yet live."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        sizes = snapshot or Snapshot(sizes=Counter(p.write for p in parts))
        folders = [f"{self.root}/{table}/{f}" for found in sizes.locations(parts) for f in found]
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*folders)
                .select(*schema.names))

    def _live(self, table: str, schema: T.StructType, number: int | None) -> DataFrame:
        snapshot = self.snapshots.at(number)
        return self._scan(table, schema, snapshot.of(table), snapshot)

    def read_raw(self, snapshot: int | None = None) -> DataFrame:
        """Raw rows with their partition columns (batch, period, tenant_bucket), as of a snapshot or the latest one."""
        return self._live(LOG_TABLE, self.raw_schema(), snapshot)

    def read_states(self, spec: RollupSpec, snapshot: int | None = None) -> DataFrame:
        """State rows of a rollup with their partition columns, as of a snapshot or the latest one."""
        return self._live(self.state_table(spec), self.state_schema(spec), snapshot)

    def rollup(self, spec: RollupSpec, snapshot: int | None = None) -> DataFrame:
        """Final numbers of a rollup: merge state rows per key, then finalize."""
        return R.finalize_rollup(self.read_states(spec, snapshot), spec, self.mode, self.k)

    def newest_first(self, rows: Callable[[DataFrame], DataFrame], n: int) -> DataFrame:
        """Raw rows of the newest periods, as many as hold ``n`` of those that ``rows`` selects.

        Periods are read from the newest back, twice as many each time, so a
        table of many months is read only as far as needed.
        """
        snapshot = self.snapshots.at()
        parts = snapshot.of(LOG_TABLE)
        periods, take = sorted({p.period for p in parts}, reverse=True), 1
        while True:
            recent = self._scan(LOG_TABLE, self.raw_schema(), [p for p in parts if p.period in periods[:take]], snapshot)
            if take >= len(periods) or rows(recent).limit(n).count() == n:
                return recent
            take *= 2

    # -- rollups of a store in use -----------------------------------------------------

    def add_rollup(self, spec: RollupSpec) -> None:
        """Keep one more rollup from the next batch on; ``fill_rollup`` adds its history."""
        if spec not in self.rollups:
            self.rollups = (*self.rollups, spec)

    def fill_rollup(self, spec: RollupSpec, most: int | None = None) -> int:
        """Build the states of stored batches that a rollup lacks, ``most`` of them at a time; returns how many it filled.

        Each batch has its states or has none, so filling can be broken off and
        started again while other batches arrive. A batch that is rewritten
        meanwhile keeps the states that came with its new rows.
        """
        snapshot, table = self.snapshots.at(), self.state_table(spec)
        known = {p.batch for p in snapshot.of(table)} | set(snapshot.folded.get(table, {}))
        missing = set(sorted({p.batch for p in snapshot.of(LOG_TABLE)} - known)[:most])
        if not missing:
            return 0
        parts = [p for p in snapshot.of(LOG_TABLE) if p.batch in missing]
        rows = self._scan(LOG_TABLE, self.raw_schema(), parts, snapshot)
        states = self._write_states(spec, R.build_states(rows, spec, self.mode, self.k, ["batch"]), None)
        with self.snapshots.writing():
            now = self.snapshots.at()
            changed = {p.batch for p in set(parts) - set(now.parts)} | {p.batch for p in now.of(table)}
            self._switch([p for p in states if p.batch not in changed], lambda *_: False)
        return len(missing - changed)

    def differences(self, spec: RollupSpec) -> DataFrame:
        """Keys of a rollup whose figures are not those of the raw rows, with both counts."""
        truth = R.build_states(self.read_raw(), spec, self.mode, self.k)
        return R.differing_keys(self.read_states(spec), truth, spec, self.mode)

    def repair(self, spec: RollupSpec, wrong: DataFrame) -> bool:
        """Replace the states of the ``wrong`` keys by those of the raw rows; True if there were any.

        Only partitions that hold such keys are written anew. Sound keys keep
        their states. ``wrong`` is read several times, so it should be stored.
        """
        snapshot, table = self.snapshots.at(), self.state_table(spec)
        period = C.period_of("time_bucket", spec.period_unit)
        hit = {(str(r.period), r.bucket) for r in wrong.select(
            period.alias("period"), C.tenant_bucket("project_id", self.state_buckets).alias("bucket")).distinct().collect()}
        if not hit:
            return False
        parts = [p for p in snapshot.of(table) if (p.period, p.bucket) in hit]
        same = reduce(lambda a, b: a & b, [F.col(f"s.{k}").eqNullSafe(F.col(f"w.{k}")) for k in spec.keys])
        keys = wrong.select(*spec.keys).alias("w")
        old = self._scan(table, self.state_schema(spec), parts, snapshot).drop(*[f.name for f in PARTITION_FIELDS])
        # There are few buckets, however many keys are wrong: other raw rows are left out before states are built.
        buckets = F.broadcast(wrong.select("time_bucket").distinct())
        raw = self.read_raw(snapshot.number)
        raw = raw.join(buckets, C.bucket_start("timestamp", spec.grain_seconds).eqNullSafe(buckets["time_bucket"]), "left_semi")
        new = R.build_states(raw, spec, self.mode, self.k)
        states = old.alias("s").join(keys, same, "left_anti").unionByName(new.alias("s").join(keys, same, "left_semi"))
        gone = set(parts)
        self._switch(self._write_states(spec, states, f"{FOLDED}{uuid.uuid4().hex[:8]}"), lambda _, p: p in gone, based_on=gone, folded=gone)
        return True

    # -- maintenance -----------------------------------------------------------------

    def _tables(self) -> dict[str, tuple[RollupSpec | None, T.StructType]]:
        return {LOG_TABLE: (None, self.raw_schema())} | {self.state_table(s): (s, self.state_schema(s)) for s in self.rollups}

    def _rewrite(self, snapshot: Snapshot, tables: Iterable[str], chosen: Callable[[Part], bool], lost: Callable[[str], F.Column]) -> bool:
        """Remove the ``lost`` rows from the chosen parts that hold any, in all tables at once; True if there were some.

        Only partition listings reach the driver. The other parts stay as they are.
        """
        old: list[Part] = []
        new: list[Part] = []
        known = self._tables()

        def clean(table: str) -> None:
            spec, schema = known[table]
            parts = [p for p in snapshot.of(table) if chosen(p)]
            if not parts:
                return
            rows = self._scan(table, schema, parts, snapshot)
            hit = {(r.batch, str(r.period), r.tenant_bucket) for r in
                   rows.where(lost(table)).select("batch", "period", "tenant_bucket").distinct().collect()}
            hit = [p for p in parts if (p.batch, p.period, p.bucket) in hit]
            if hit:
                rest = self._scan(table, schema, hit, snapshot).where(~lost(table)).drop("period", "tenant_bucket")
                old.extend(hit)
                new.extend(self._write_states(spec, rest, None) if spec else self._write_raw(rest, None))

        run_concurrently(self.spark, [lambda t=t: clean(t) for t in tables])
        gone = set(old)
        if gone:
            self._switch(new, lambda _, p: p in gone, based_on=gone)
        return bool(gone)

    def compact(self, spec: RollupSpec, keep_batches: Collection[str] = ()) -> bool:
        """Fold the state rows of each key into one, in the partitions where a key has several; True if there were any.

        Batches in ``keep_batches`` (those a stream may still replay) are left
        untouched.
        """
        snapshot = self.snapshots.at()
        table, schema = self.state_table(spec), self.state_schema(spec)
        parts = [p for p in snapshot.of(table) if p.batch not in keep_batches]
        shared = Counter((p.period, p.bucket) for p in parts)
        parts = [p for p in parts if shared[p.period, p.bucket] > 1]
        states = self._scan(table, schema, parts, snapshot)
        if self.mode == S.EXACT:
            states = states.where("measure IS NULL")
        several = states.groupBy("period", "tenant_bucket", *spec.keys).count().where("count > 1")
        found = {(str(r.period), r.tenant_bucket) for r in several.select("period", "tenant_bucket").distinct().collect()}
        parts = [p for p in parts if (p.period, p.bucket) in found]
        if not parts:
            return False
        # Places are worked out anew, as older parts may have been written with another number of buckets.
        rows = self._scan(table, schema, parts, snapshot).select(
            *spec.keys, *S.state_columns(spec, self.mode), C.period_of("time_bucket", spec.period_unit).alias("period"),
            C.tenant_bucket("project_id", self.state_buckets).alias("tenant_bucket"))
        states = R.compact_states(rows, spec, self.mode, self.k, ["period", "tenant_bucket"])
        folded = self._write_states(spec, states, f"{FOLDED}{uuid.uuid4().hex[:8]}", placed=True)
        gone = set(parts)
        self._switch(folded, lambda _, p: p in gone, based_on=gone, folded=gone)
        return True

    def expire(self, as_of: str, keep_batches: Collection[str] = (), tables: Collection[str] | None = None) -> None:
        """Drop rows past retention at ``as_of``: raw rows after a month, states by their rollup's own time.

        Periods whose every row has expired are dropped without being read;
        those on the boundary are rewritten if they hold expired rows. Batches
        that are all gone are forgotten.
        """
        kinds = {t: (spec.ttl, spec.period_unit, "time_bucket") if spec else (RAW_TTL, "month", "timestamp")
                 for t, (spec, _) in self._tables().items() if tables is None or t in tables}
        cutoff = {ttl: F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {ttl}") for ttl, _, _ in kinds.values()}
        bounds = self.spark.range(1).select(*[F.struct(
            oldest_kept_period(as_of, ttl, unit).cast("string"), C.period_of(cutoff[ttl], unit).cast("string")).alias(t)
            for t, (ttl, unit, _) in kinds.items()]).first()
        kept = set(keep_batches)

        def change(now: Snapshot) -> Snapshot:
            parts = [p for p in now.parts if p.table not in kinds or p.batch in kept or p.period >= bounds[p.table][0]]
            folded = {t: {b: last for b, last in known.items() if t not in kinds or last >= bounds[t][0]} for t, known in now.folded.items()}
            return replace(now, parts=tuple(parts), folded=folded)

        self.snapshots.commit(change)
        self._rewrite(self.snapshots.at(), kinds, lambda p: p.batch not in kept and p.period <= bounds[p.table][1],
                      lambda t: ~C.is_kept(kinds[t][2], kinds[t][0], as_of))

    def maintain(self, as_of: str, keep_batches: Collection[str] = ()) -> None:
        """Periodic maintenance: expire all tables, then compact every rollup."""
        self.expire(as_of, keep_batches)
        run_concurrently(self.spark, [lambda spec=spec: self.compact(spec, keep_batches) for spec in self.rollups])

    def erase_tenant(self, project_id: str) -> bool:
        """Erase all rows and states of one project; True if there were any.

        Only partitions that hold the project are written anew. Its data leaves
        the disk with the next ``purge``. Quarantined lines are not searched.
        """
        own = self.spark.range(1).select(*[C.tenant_bucket(F.lit(project_id), n) for n in (self.buckets, self.state_buckets)]).first()
        return self._rewrite(self.snapshots.at(), self._tables(), lambda p: p.bucket == own[int(p.table != LOG_TABLE)],
                             lambda _: F.col("project_id") == F.lit(project_id))

    def purge(self, keep: Iterable[int] = ()) -> list[str]:
        """Delete data and records that neither the latest snapshot nor those in ``keep`` need.

        Only folders that this object has written are deleted. Unused ones of
        earlier runs are returned, for their owner to remove.
        """
        kept = [self.snapshots.at(), *map(self.snapshots.at, keep)]
        live = {p for s in kept for p in s.parts}
        writes = {(p.table, p.write) for p in live}
        for (table, write), parts in list(self._made.items()):
            if (table, write) not in writes:
                self._folder.delete(f"{table}/write={write}")
                del self._made[table, write]
            else:
                for p in set(parts) - live:
                    self._folder.delete(f"{table}/write={write}/{p.folder}")
                self._made[table, write] = [p for p in parts if p in live]
        for number in self.snapshots.made - {s.number for s in kept}:
            self.snapshots.delete(number)
        found = [f for t in self._tables() for f in self._folder.find(f"{t}/write=*")]
        return [f"{self.root}/{f}" for f in found if tuple(f.rsplit("/write=", 1)) not in writes]

    # -- SQL surface --------------------------------------------------------------------

    def _publish_functions(self, client_db: str, internal_db: str) -> None:
        """Table functions of the hourly figures over any range of whole hours, merged from states.

        SQL calls table functions by their bare name, so clients select the database first (``USE analytics``).
        """
        width = "date_trunc('HOUR', {0}) = {0}"
        for spec in self.rollups:
            if spec.grain_seconds != 3600:
                continue
            keys = [k for k in spec.keys if k != "time_bucket"]
            hours = (f"(SELECT * FROM {internal_db}.{spec.table} WHERE time_bucket >= range_start AND time_bucket < range_end "
                     f"AND assert_true({width.format('range_start')} AND {width.format('range_end')}, 'bounds must be whole hours') IS NULL)")
            columns = ", ".join([f"`{k}` STRING" for k in keys] + [
                f"`{a}` {'BIGINT' if a in ('count', 'err_count') or a.endswith('_max') else 'DOUBLE'}" for _, a in S.finalize_exprs(spec)])
            figures = ", ".join([f"`{k}`" for k in keys] + [f"{e} AS `{a}`" for e, a in S.finalize_exprs(spec)])
            self.spark.sql(f"CREATE OR REPLACE FUNCTION {client_db}.{spec.table}_between(range_start TIMESTAMP_NTZ, range_end TIMESTAMP_NTZ) "
                           f"RETURNS TABLE ({columns}) RETURN SELECT {figures} FROM ({S.merged_sql(spec, self.mode, hours, keys, self.k, True)})")

    def publish_views(self, client_db: str = "analytics", internal_db: str = "analytics_internal") -> list[str]:
        """Create both namespaces and (re)publish the raw table and four rollups as views.

        ``internal_db`` holds the state tables; ``client_db`` the raw table
        and the finalized rollups, which merge states on read. Safe to
        repeat; call again after maintenance so that views follow.
        """
        spark = self.spark
        for db in (client_db, internal_db):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/_catalog/{db}.db'")
        names = []
        spark.sql(f"CREATE OR REPLACE VIEW {client_db}.{LOG_TABLE} AS "
                  f"SELECT {', '.join('`' + c + '`' for c in LOG_COLUMNS)} FROM ({self._scan_sql(LOG_TABLE, self.raw_schema())})")
        names.append(f"{client_db}.{LOG_TABLE}")
        for spec in self.rollups:
            cols = ", ".join(f"`{c}`" for c in spec.keys + S.state_columns(spec, self.mode))
            spark.sql(f"CREATE OR REPLACE VIEW {internal_db}.{spec.table} AS "
                      f"SELECT {cols} FROM ({self._scan_sql(self.state_table(spec), self.state_schema(spec))})")
            spark.sql(f"CREATE OR REPLACE VIEW {client_db}.{spec.table} AS "
                      + S.client_view_sql(spec, self.mode, f"{internal_db}.{spec.table}", self.k))
            names.append(f"{client_db}.{spec.table}")
        self._publish_functions(client_db, internal_db)
        return names

    def _scan_sql(self, table: str, schema: T.StructType) -> str:
        snapshot = self.snapshots.at()
        whole, single = snapshot.locations(snapshot.of(table))
        if not whole and not single:
            columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
            return f"SELECT {columns} WHERE 1 = 0"
        # One pattern that matches just the live partition folders.
        return f"SELECT * FROM parquet.`{self.root}/{table}/{{{','.join([f'{w}/*/*/*' for w in whole] + single)}}}`"
