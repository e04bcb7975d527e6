"""Stored tables that change together, or not at all.

Every write goes to a new folder, so what readers see stays as it is until
``commit`` names the new folders in one small state file.  A run that fails
before that leaves the old tables readable and is simply repeated.

    <path>/<table>/version=<id>/part=<part>/   rows
    <path>/states/<number>-<id>/               which versions and parts count

A table is replaced as a whole or by parts, such as days; the parts that a run
doesn't touch keep their files.  One job at a time may write to a set.  Folders
that no longer count are left for ``outdated`` to name and users to delete.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHOLE = "whole"
STATE = "name string, version string, part string, mark long"


class TableSet:
    """The tables under ``path`` as the latest commit left them.

    ``mark`` is a number that the committing job keeps with its tables, such as
    the last batch they hold; -1 at first.  ``form`` is the files' format.
    """

    def __init__(self, spark: SparkSession, path: str, form: str = "parquet"):
        self.spark, self.path, self.form = spark, path.rstrip("/"), form
        self.number, self.mark = 0, -1
        self.live: dict[str, list[tuple[str, str]]] = {}
        self.staged: dict[str, list[tuple[str, str]]] = {}
        state = self._latest_state()
        if state:
            self.number = int(state.rstrip("/").rsplit("/", 2)[1].split("-")[0])
            for row in spark.read.schema(STATE).json(state).collect():  # a row per live part
                self.mark = row.mark
                self.live.setdefault(row.name, [])
                if row.version:
                    self.live[row.name].append((row.version, row.part))

    def _latest_state(self) -> str | None:
        # Only names are listed; no state file but the latest is opened.
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        try:
            return files.load(f"{self.path}/states").agg(F.max("path")).first()[0]
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def __contains__(self, name: str) -> bool:
        return name in self.live or name in self.staged

    def _parts(self, name: str) -> list[tuple[str, str]]:
        return self.staged.get(name, self.live.get(name, []))

    def stage(
        self, rows: DataFrame, name: str, part: Column | None = None, parts: list[str] | None = None,
        order: tuple[str, ...] = (), add: bool = False,
    ) -> None:
        """Write ``rows`` as what table ``name`` will hold from the next commit on.

        Without ``part`` they replace the whole table.  With it, ``part`` gives
        each row's part, and ``parts`` names every part being replaced, also those
        that get no rows; the others stay.  Files are sorted by ``order``.  With
        ``add``, the rows join those that the parts hold already.
        """
        version = f"{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/{name}/version={version}"
        if part is None:
            (rows.sortWithinPartitions(*order) if order else rows).write.format(self.form).save(f"{folder}/part={WHOLE}", ignoreNullFields=False)
            self.staged[name] = [(version, WHOLE)]
            return
        (
            rows.withColumn("part", part).hint("rebalance", "part")
            .sortWithinPartitions("part", *order).write.partitionBy("part").format(self.form).save(folder, ignoreNullFields=False)
        )
        kept = [(v, p) for v, p in self._parts(name) if add or p not in parts]
        self.staged[name] = kept + [(version, p) for p in parts]

    def versions(self, name: str, part: str) -> int:
        """How many writes the rows of a part are spread over."""
        return sum(p == part for _, p in self._parts(name))

    def read(self, name: str, schema: StructType | str | None = None, parts: list[str] | None = None) -> DataFrame:
        """Table ``name``, staged rows included, or only some of its ``parts``.

        ``schema`` may be left out for a table that was written as a whole.
        """
        held = [(v, p) for v, p in self._parts(name) if parts is None or p in parts]
        if len(held) == 1 and held[0][1] == WHOLE:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.format(self.form).load(self.folder(name))
        fields = self.spark.createDataFrame([], schema).schema
        if not held:
            return self.spark.createDataFrame([], fields)
        found = (
            self.spark.read.schema(StructType([*fields.fields]).add("version", "string").add("part", "string"))
            .option("basePath", f"{self.path}/{name}")
            .format(self.form).load(sorted({f"{self.path}/{name}/version={v}" for v, _ in held}))
        )
        return found.where(F.expr(_live_rows(held))).select(*fields.names)

    def folder(self, name: str) -> str:
        """Where the files of table ``name``, written as a whole, lie at present."""
        ((version, part),) = self._parts(name)
        return f"{self.path}/{name}/version={version}/part={part}"

    def commit(self, mark: int = -1) -> None:
        """Switch every staged table at once, and keep ``mark`` with them."""
        live = self.live | self.staged
        rows = [(n, v, p, mark) for n, held in live.items() for v, p in held or [(None, None)]]
        state = f"{self.path}/states/{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(rows, STATE).coalesce(1).write.json(state)
        self.live, self.staged, self.number, self.mark = live, {}, self.number + 1, mark

    def publish(self, name: str, view: str, schema: StructType | str | None = None) -> None:
        """Give table ``name`` the catalog name ``view``, which SQL and dashboards
        can read; it shows the committed rows and is replaced in one step."""
        held = self.live[name]
        columns = self.read(name, schema).schema.fields
        if held:
            source = f"{self.form}.`{self.path}/{name}`"
            names = ", ".join(f"`{c.name}`" for c in columns)
            query = f"SELECT {names} FROM {source} WHERE {_live_rows(held)}"
        else:
            nulls = ", ".join(f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in columns)
            query = f"SELECT {nulls} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def outdated(self) -> list[str]:
        """Folders that no committed table needs, such as earlier versions and
        what failed runs left.  Nothing deletes them but their owner."""
        live = {f"/version={v}/part={p}" for held in self.live.values() for v, p in held}
        found = []
        for name in self.live:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{self.path}/{name}")
            folders = files.select(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder")).distinct()
            found += [f.folder for f in folders.collect() if not any(f.folder.endswith(x) for x in live)]
        return sorted(found)


def _live_rows(held: list[tuple[str, str]]) -> str:
    """The condition that picks these versions' parts; Spark prunes folders by it."""
    by_version = defaultdict(list)
    for version, part in held:
        by_version[version].append(f"'{part}'")
    return " OR ".join(f"(version = '{v}' AND part IN ({', '.join(sorted(p))}))" for v, p in sorted(by_version.items()))
