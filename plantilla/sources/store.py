"""The stored squad: one Parquet table of player columns, shirt number and load
batch, partitioned by batch, with a quarantine of rejected rows, the outcome of
every loaded row and a log of completed batches.  Only the squad has a folder for
each batch; the other tables name the batch in a column, so that the number of their
files does not grow with the number of batches.

Loads only ever add files.  Every load writes under an id of its own and then
records which batches of which source it has loaded.  A reader sees, for each
batch of a source, the rows of its latest recorded load, and always the rows the
store began with.  So a re-run replaces a batch's earlier output even if it now
accepts nothing, a load that stopped half-way leaves no trace, and equal batch
numbers from different sources never meet.  A rewrite of the whole squad (after
releases and transfers) goes to a new version folder; the current version is the
highest one whose write completed.

A change of a few players, such as a day's transfers, leaves all these files as
they are.  It adds a change set, which holds the players' rows as they stand now.
Readers take a player's rows from the latest change set that has them.  After
``MOST_CHANGE_SETS`` the squad is written anew with the changes in place.

A players report can be kept beside the squad.  Each load then adds what its own
players contribute to the report's groups, and the report is merged from these
parts without reading the squad.

A load has to know who bears its records' names and which numbers its teams hold.
A small load onto a squad larger than one bucket therefore uses a second, narrow table
of names, teams and numbers, once in hash buckets of the name and once in those of the
team.  It reads only the buckets of its own names and teams.  The table is written when
it is first needed, and anew when the squad has grown fourfold since.  A load with more
records than there are buckets would meet them all, so it reads the squad itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.operators.report_parts import contributions
from plantilla.schema import PLAYER_FIELDS, STORE_SCHEMA
from plantilla.session import materialize

#: Load id of the rows that a store begins with.
STORED = "stored"

#: Bytes of the squad that one bucket of the lookup table stands for.
BYTES_PER_BUCKET = 64 * 2**20
#: The numbers of the buckets that a load reads come to the driver, so there are at most so many.
MOST_BUCKETS = 10_000
#: Change sets beside the squad before it is written anew.
MOST_CHANGE_SETS = 50
#: What players are looked up by.
LOOKED_UP_BY = ("nombre", "equipo")
LOOKUP_SCHEMA = "nombre string, equipo string, dorsal int, batch_id bigint, load_id string, looked_up_by string, bucket int"


class SquadStore:
    def __init__(self, spark: SparkSession, root: str, bytes_per_bucket: int = BYTES_PER_BUCKET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bytes_per_bucket = bytes_per_bucket
        self._made: list[tuple[int, str]] = []

    # paths -----------------------------------------------------------------
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _exists(self, path: str) -> bool:
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path))

    def _folders(self, prefix: str, finished: bool = True) -> list[str]:
        """What follows ``prefix`` in the names of folders, by default only of those
        whose write completed."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        paths = [status.getPath() for status in fs.listStatus(root) if status.getPath().getName().startswith(prefix)]
        done = lambda path: fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))
        return sorted(path.getName()[len(prefix):] for path in paths if not finished or done(path))

    def _versions(self, finished: bool = True) -> list[int]:
        return sorted(int(number) for number in self._folders("squad-v", finished))

    def exists(self) -> bool:
        return bool(self._versions())

    @property
    def version(self) -> int:
        return max(self._versions(), default=1)

    @property
    def squad_path(self) -> str:
        return f"{self.root}/squad-v{self.version:05d}"

    def _new_folder(self, name: str, version: int) -> str:
        """The path of a folder that this object is about to write for a version."""
        path = f"{self.root}/{name}"
        self._made.append((version, path))
        return path

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/rejected-rows"

    @property
    def outcome_path(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    # reading ---------------------------------------------------------------
    def loads(self) -> DataFrame:
        """The latest load of every batch: ``source, batch_id, load_id, committed_at``."""
        if not self._exists(self.commits_path):
            return self.spark.createDataFrame([], "source string, batch_id bigint, load_id string, committed_at timestamp")
        latest = F.max(F.struct("committed_at", "load_id")).alias("_last")
        done = self.spark.read.parquet(self.commits_path).groupBy("source", "batch_id").agg(latest)
        return done.select("source", "batch_id", "_last.load_id", "_last.committed_at")

    def _visible(self, rows: DataFrame, but: tuple[str, DataFrame] | None = None) -> DataFrame:
        """Rows of the latest loads and those the store began with; without the
        batches ``but`` names as ``(source, batches)``, so that they can be re-run."""
        loads = self.loads()
        if but is not None:
            source, batches = but
            again = batches.select("batch_id").distinct().withColumn("source", F.lit(source))
            loads = loads.join(again, ["source", "batch_id"], "left_anti")
        current = loads.select("load_id", "batch_id", F.lit(True).alias("_current"))
        return rows.join(current, ["load_id", "batch_id"], "left").filter(F.col("_current") | (F.col("load_id") == STORED)).drop("_current")

    def rows(self, but: tuple[str, DataFrame] | None = None) -> DataFrame:
        """The combined table with the load that each row came from."""
        schema = f"{self._ddl(STORE_SCHEMA)}, load_id string"
        if not self._versions():
            return self.spark.createDataFrame([], schema)
        return self._changed(self._visible(self.spark.read.schema(schema).parquet(self.squad_path), but), but)

    def _change_sets(self) -> list[str]:
        return self._folders(f"changes-v{self.version:05d}-")

    def _changed(self, rows: DataFrame, but: tuple[str, DataFrame] | None = None) -> DataFrame:
        """``rows`` with the players of the change sets as these have them.  A player is
        known by name and load, so one who left and was loaded again is another."""
        sets = self._change_sets()
        if not sets:
            return rows
        who = ["nombre", "load_id"]
        schema = f"{self._ddl(STORE_SCHEMA)}, load_id string, gone boolean, change_set int"
        found = self.spark.read.schema(schema).parquet(*[f"{self.root}/changes-v{self.version:05d}-{name}" for name in sets])
        latest = found.groupBy(*who).agg(F.max("change_set").alias("change_set"))
        now = found.join(latest, [*who, "change_set"]).filter(~F.col("gone"))
        return rows.join(latest, who, "left_anti").unionByName(self._visible(now, but).select(*rows.columns))

    def rows_of(self, names: DataFrame) -> DataFrame:
        """The stored rows of the players in ``names`` (``nombre``).  In a squad with
        buckets, their batches are looked up first and only those are read."""
        names = names.select("nombre").distinct()
        lookup = self._lookup(names)
        if lookup is None:
            return self.rows().join(names, "nombre", "left_semi")
        path, buckets = lookup
        own = names.select(places(buckets, ["nombre"])).distinct().collect()
        table = self.spark.read.schema(LOOKUP_SCHEMA).parquet(path)
        table = table.filter((F.col("looked_up_by") == "nombre") & F.col("bucket").isin([row["bucket"] for row in own]))
        batches = table.join(names, "nombre", "left_semi").select("batch_id").distinct()
        squad = self.spark.read.schema(f"{self._ddl(STORE_SCHEMA)}, load_id string").parquet(self.squad_path)
        return self._changed(self._visible(squad.join(batches, "batch_id", "left_semi"))).join(names, "nombre", "left_semi")

    def rows_near(self, records: DataFrame, but: tuple[str, DataFrame] | None = None) -> DataFrame:
        """``nombre, equipo, dorsal`` of all stored rows that share a name or a team
        with ``records``, and of some others.  A row may come twice."""
        lookup = self._lookup(records)
        if lookup is None:
            return self.rows(but).select("nombre", "equipo", "dorsal")
        path, buckets = lookup
        wanted = {by: [] for by in LOOKED_UP_BY}
        for row in records.select(places(buckets)).distinct().collect():
            wanted[row["looked_up_by"]].append(row["bucket"])
        table = self.spark.read.schema(LOOKUP_SCHEMA).parquet(path)
        by_name, by_team = [(F.col("looked_up_by") == by) & F.col("bucket").isin(wanted[by]) for by in LOOKED_UP_BY]
        near = table.filter(by_name | by_team).select("nombre", "equipo", "dorsal", "batch_id", "load_id")
        return self._changed(self._visible(near, but), but).select("nombre", "equipo", "dorsal")

    def _lookup(self, wanted: DataFrame | None = None) -> tuple[str, int] | None:
        """The lookup table for a squad of this size, written now if there is none yet.
        None for a small squad, and where ``wanted`` has so many rows that they would
        be spread over all buckets."""
        if wanted is not None:
            buckets = self._buckets()
            if buckets < 2 or wanted.limit(buckets).count() == buckets:
                return None
        self._cut_buckets()
        return self._kept_lookup()

    def _kept_lookup(self) -> tuple[str, int] | None:
        """Folder and number of buckets of the current version's finest lookup table."""
        prefix = f"lookup-v{self.version:05d}-"
        found = [(int(name.split("-")[0]), name) for name in self._folders(prefix)]
        if not found:
            return None
        buckets, name = max(found)
        return f"{self.root}/{prefix}{name}", buckets

    @staticmethod
    def _ddl(schema) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)

    def squad(self, but: tuple[str, DataFrame] | None = None) -> DataFrame:
        """The combined table of players and their numbers."""
        return self.rows(but).select(*STORE_SCHEMA.fieldNames())

    def players_and_numbers(self, but: tuple[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
        return split_squad(self.rows(but))

    def outcomes(self) -> DataFrame:
        """What became of every row of the latest loads."""
        return self._visible(self.spark.read.option("mergeSchema", "true").parquet(self.outcome_path))

    def quarantine(self) -> DataFrame:
        return self._visible(self.spark.read.option("mergeSchema", "true").parquet(self.quarantine_path))

    def _reports(self) -> dict[str, str]:
        """The folders of the reports kept on the squad as it stands, by cut-off date."""
        state = f"v{self.version:05d}-{len(self._change_sets())}-"
        return {name[:10]: f"{self.root}/report-{state}{name}" for name in self._folders(f"report-{state}")}

    def report_parts(self, dia) -> DataFrame:
        """What each load adds to the players report since ``dia``.  The first call reads
        the squad, as does the first one after exits; from then on loads add their parts."""
        day = str(dia)
        if day not in self._reports():
            name = f"report-v{self.version:05d}-{len(self._change_sets())}-{day}-{uuid.uuid4().hex}"
            parts = contributions(self.rows(), dia)
            parts.write.parquet(self._new_folder(name, self.version))
        return self._visible(self.spark.read.parquet(self._reports()[day]))

    # writing ---------------------------------------------------------------
    @staticmethod
    def _by_batch(df: DataFrame) -> DataFrame:
        """Cluster rows by batch before a partitioned write, so each batch folder
        gets few files; adaptive execution still splits a batch that is large."""
        return df.hint("rebalance", "batch_id")

    @staticmethod
    def _add(df: DataFrame, load_id: str, path: str) -> None:
        df.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(path)

    def write_load(self, source: str, batches: DataFrame, accepted: DataFrame, outcome: DataFrame) -> None:
        """Add a load's accepted players and the outcome of its rows, then make
        them current for all its ``batches``, also those that accept nothing."""
        load_id = uuid.uuid4().hex
        if not self._exists(self.squad_path):
            self._new_folder("squad-v00001", 1)
        lookup, reports = self._kept_lookup(), self._reports()
        if lookup is not None or reports:
            accepted = materialize(accepted)
        # these rows come dealt out by batch
        rows = accepted.select(*STORE_SCHEMA.fieldNames()).withColumn("load_id", F.lit(load_id))
        rows.write.mode("append").partitionBy("batch_id").parquet(self.squad_path)
        if lookup is not None:
            write_lookup(accepted.withColumn("load_id", F.lit(load_id)), *lookup)
        for day, path in reports.items():
            self._add(contributions(accepted.withColumn("load_id", F.lit(load_id)), day), load_id, path)
        self._add(outcome.filter(F.col("reason").isNotNull()), load_id, self.quarantine_path)
        self._add(outcome, load_id, self.outcome_path)
        done = batches.select(F.lit(source).alias("source"), F.col("batch_id").cast("long"), F.lit(load_id).alias("load_id")).distinct()
        done.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(self.commits_path)

    def _buckets(self) -> int:
        """How many buckets suit the squad at its size."""
        if not self._exists(self.squad_path):
            return 0
        fs, jvm = self._fs()
        size = fs.getContentSummary(jvm.org.apache.hadoop.fs.Path(self.squad_path)).getLength()
        return min(MOST_BUCKETS, size // self.bytes_per_bucket)

    def _cut_buckets(self) -> None:
        """Write the lookup table if the squad has outgrown a bucket, and again in finer
        buckets if it has grown fourfold since."""
        buckets, lookup = self._buckets(), self._kept_lookup()
        if buckets < (2 if lookup is None else min(MOST_BUCKETS, 4 * lookup[1])) or lookup is not None and lookup[1] == buckets:
            return
        rows = self.spark.read.schema(f"{self._ddl(STORE_SCHEMA)}, load_id string").parquet(self.squad_path)
        write_lookup(rows, self._new_folder(f"lookup-v{self.version:05d}-{buckets}-{uuid.uuid4().hex}", self.version), buckets)

    def change(self, before: DataFrame, after: DataFrame) -> None:
        """Replace the rows of the players in ``before`` by those in ``after``, both as
        ``rows`` has them.  Players missing from ``after`` leave the squad."""
        prefix = f"changes-v{self.version:05d}-"
        place = 1 + max((int(name.split("-")[0]) for name in self._folders(prefix, finished=False)), default=0)
        columns = [*STORE_SCHEMA.fieldNames(), "load_id"]
        gone = before.dropDuplicates(["nombre", "load_id"]).join(after, ["nombre", "load_id"], "left_anti")
        rows = after.select(*columns, F.lit(False).alias("gone")).unionByName(gone.select(*columns, F.lit(True).alias("gone")))
        rows = rows.withColumn("change_set", F.lit(place)).hint("rebalance")
        rows.write.parquet(self._new_folder(f"{prefix}{place:06d}-{uuid.uuid4().hex}", self.version))
        if len(self._change_sets()) >= MOST_CHANGE_SETS:
            self.rewrite(self.rows())

    def rewrite(self, squad_rows: DataFrame) -> None:
        """Write a whole new version of the squad.  Earlier versions stay as they are,
        so the rows may be read from them while they are written."""
        versions = self._versions(finished=False)
        version = (versions[-1] if versions else 0) + 1
        path = self._new_folder(f"squad-v{version:05d}", version)
        rows = squad_rows if "load_id" in squad_rows.columns else squad_rows.withColumn("load_id", F.lit(STORED))
        self._by_batch(rows.select(*STORE_SCHEMA.fieldNames(), "load_id")).write.partitionBy("batch_id").parquet(path)

    def compact(self) -> None:
        """Write the squad anew with one file for each batch of usual size, without the
        rows of replaced loads and with all change sets in place.

        Readers that began earlier go on with the version they read, so that one stays.
        Still older versions are removed if this object wrote them; what other sessions
        wrote is left to whoever keeps the folder."""
        replaced = self.version
        self.rewrite(self.rows())
        fs, jvm = self._fs()
        for version, path in self._made:
            if version < replaced:
                fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)
        self._made = [(version, path) for version, path in self._made if version >= replaced]


def places(buckets: int, looked_up_by=LOOKED_UP_BY) -> Column:
    """The buckets of a row, as rows of ``looked_up_by`` and ``bucket``."""
    bucket = lambda by: F.pmod(F.xxhash64(by), F.lit(buckets)).cast("int").alias("bucket")
    return F.inline(F.array(*[F.struct(F.lit(by).alias("looked_up_by"), bucket(by)) for by in looked_up_by]))


def write_lookup(rows: DataFrame, path: str, buckets: int) -> None:
    """Add squad rows to a lookup table, each under its name and under its team."""
    placed = rows.select("nombre", "equipo", "dorsal", "batch_id", "load_id", places(buckets)).hint("rebalance", "looked_up_by", "bucket")
    placed.write.mode("append").partitionBy("looked_up_by", "bucket").parquet(path)


def split_squad(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The combined table as players and number rows."""
    players = rows.select(*PLAYER_FIELDS, "batch_id", "load_id").dropDuplicates(["nombre"])
    numbers = rows.filter(F.col("dorsal").isNotNull()).select(F.col("nombre").alias("jugador"), "dorsal")
    return players, numbers


def combined_squad(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Players with their distinct number rows; a player without one gets a
    single row with NULL ``dorsal``.  Number rows naming nobody are left out."""
    nums = numbers.select(F.col("jugador").alias("nombre"), "dorsal").distinct()
    load = F.col("load_id") if "load_id" in players.columns else F.lit(STORED)
    p = players.select(*PLAYER_FIELDS, F.col("batch_id").cast("long").alias("batch_id"), load.alias("load_id"))
    return p.join(nums, "nombre", "left").select(*STORE_SCHEMA.fieldNames(), "load_id")


def store_combined_squad(store: SquadStore, players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Write the stored squad as the combined table and return it as read back."""
    store.rewrite(combined_squad(players, numbers))
    return store.squad()
