"""Persisted tables on plain Parquet.

Parquet has no MERGE and a table cannot be overwritten while it is being
read, so every write of a table goes to a new version folder
(``<root>/<name>/v000001``) and readers always take the latest complete
version. A version is complete once Spark's ``_SUCCESS`` marker exists; a job
that dies mid-write leaves an incomplete folder that readers skip and the
next write supersedes. One writer per table is assumed.

A large table that changes a little at a time is kept in parts. Its versions
hold only the rows that they add, and their ``_SUCCESS`` marker lists the folders that
make up the table, so a change rewrites the parts it touches and becomes visible in
one step, when the marker gets its name. Every folder keeps the columns it was written
with; reading brings them to the table's latest ones.

A merge doesn't rewrite the rows that it replaces: it adds the new rows and the keys of the
outdated ones, which reading leaves out.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from finmart.operators.incremental import sync_schema

PART_COLUMN = "table_part"
# The version that holds a row; with the row's key it names an outdated row.
HELD_IN = "held_in"
# Versions that stay readable behind the current one.
KEPT_VERSIONS = 2


def _layout(schema: StructType) -> dict:
    """Names and types of a table's columns, as a version's marker keeps them."""
    return StructType([StructField(f.name, f.dataType) for f in schema]).jsonValue()


class TableStore:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}
        # Per table, the versions written in parts through this object, and the folders that the latest ones list.
        self._own: dict[str, set[int]] = {}
        self._changes: dict[str, dict[int, set[str]]] = {}

    # file-system helpers (Hadoop API, so any shared file system works) -------
    def _fs_and_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath, jvm

    def _all_versions(self, name: str) -> list[int]:
        """Version numbers present for ``name`` (complete or not), ascending."""
        fs, hpath, _ = self._fs_and_path(f"{self.root}/{name}")
        if not fs.exists(hpath):
            return []
        out = []
        for status in fs.listStatus(hpath):
            base = status.getPath().getName()
            if base.startswith("v") and base[1:].isdigit():
                out.append(int(base[1:]))
        return sorted(out)

    def _latest_complete(self, name: str) -> int | None:
        """The newest version with a success marker; older ones are not probed."""
        fs, _, jvm = self._fs_and_path(self.root)
        for v in reversed(self._all_versions(name)):
            marker = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/v{v:06d}/_SUCCESS")
            if fs.exists(marker):
                return v
        return None

    def _next_version(self, name: str) -> int:
        versions = self._all_versions(name)
        return (versions[-1] if versions else 0) + 1

    # public API ----------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self._latest_complete(name) is not None

    def path(self, name: str) -> str | None:
        v = self._latest_complete(name)
        return None if v is None else f"{self.root}/{name}/v{v:06d}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        table = self.read_or_none(name, schema)
        if table is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        return table

    def read_or_none(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        path = self.path(name)
        if path is None:
            return None
        listing = self._listing(path)
        if listing is not None:
            return self._read_listed(name, listing, schema)
        schema = schema or self._schemas.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's next version and return it read back."""
        path = f"{self.root}/{name}/v{self._next_version(name):06d}"
        df.write.mode("errorifexists").parquet(path)
        self._schemas[name] = df.schema
        return self.spark.read.schema(df.schema).parquet(path)

    # tables in parts -------------------------------------------------------------
    def _listing(self, path: str) -> dict | None:
        """What the marker of the version at ``path`` lists; None for a version that holds the whole table."""
        fs, marker, jvm = self._fs_and_path(f"{path}/_SUCCESS")
        stream = fs.open(marker)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text) if text else None

    def _read_listed(
        self, name: str, listing: dict, schema: StructType | None = None, parts: Collection[str] | None = None, outdated: bool = False
    ) -> DataFrame:
        """The listed rows; with ``outdated`` also those that merges replaced, and the version that holds each in ``HELD_IN``."""
        layouts = [StructType.fromJson(x) for x in listing["layouts"]]
        schema = schema or layouts[-1]
        folders: dict[int, list[str]] = {}
        for part, held in listing["parts"].items():
            if parts is None or part in parts:
                for folder, layout in held:
                    folders.setdefault(layout, []).append(folder)
        gone = {i: folders.pop(i) for i in [*folders] if i < 0}
        tables = []
        for i, found in sorted(folders.items()):
            rows = self.spark.read.schema(layouts[i]).option("recursiveFileLookup", "true").parquet(*self._roots(name, listing, found))
            held_in = F.substring_index(F.substring_index("_metadata.file_path", f"/{name}/", -1), "/", 1).alias(HELD_IN)
            if gone or outdated:
                rows = rows.select("*", held_in)
                tables.append(sync_schema(rows, StructType([*schema, StructField(HELD_IN, StringType())])))
            else:
                tables.append(rows if _layout(schema) == listing["layouts"][i] else sync_schema(rows, schema))
        if not tables:
            return self.spark.createDataFrame([], StructType([*schema, *[StructField(HELD_IN, StringType())] * outdated]))
        table = reduce(DataFrame.unionByName, tables)
        if outdated or not gone:
            return table
        for i, found in gone.items():
            layout = StructType.fromJson(listing["keys"][i])
            keys = self.spark.read.schema(layout).option("recursiveFileLookup", "true").parquet(*self._roots(name, listing, found))
            # Not an anti join: that would be moved before HELD_IN is cut from the file's path, and shuffle the paths.
            table = table.join(keys.withColumn(f"__gone{i}", F.lit(True)), layout.names, "left").where(F.col(f"__gone{i}").isNull())
        return table.select(*schema.names)

    def _roots(self, name: str, listing: dict, folders: list[str]) -> list[str]:
        """Few paths that hold just ``folders``: the parent of those that are all it has."""
        beside: dict[str, list[str]] = {}
        for folder in folders:
            beside.setdefault(folder.rpartition("/")[0], []).append(folder)
        whole = listing.get("folders", {})
        return [f"{self.root}/{name}/{x}" for parent, found in beside.items() for x in ([parent] if len(found) == whole.get(parent) else found)]

    def _current(self, name: str) -> dict:
        """The listing of the table's latest version, also of one that isn't kept in parts: that is one part without a name."""
        path = self.path(name)
        if path is None:
            return {"layouts": [], "parts": {}, "notes": {}}
        listing = self._listing(path)
        if listing is None:
            layout = self._schemas.get(name) or self.spark.read.parquet(path).schema
            listing = {"layouts": [_layout(layout)], "parts": {"": [[path.rsplit("/", 1)[1], 0]]}, "notes": {}}
        return listing

    def part_names(self, name: str) -> list[str]:
        """The parts of the table's latest version, ascending."""
        return sorted(self._current(name)["parts"])

    def read_parts(self, name: str, parts: Collection[str], schema: StructType | None = None) -> DataFrame:
        """The rows of some parts of an existing table, in its latest columns or those of ``schema``; parts that it lacks have none."""
        return self._read_listed(name, self._current(name), schema, parts)

    def read_written(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The rows of an existing table and, until they are cleared away, those that merges replaced; ``HELD_IN`` is the version that holds each."""
        return self._read_listed(name, self._current(name), schema, outdated=True)

    def version_count(self, name: str) -> int:
        """How many versions hold rows of the table."""
        return len({folder.partition("/")[0] for held in self._current(name)["parts"].values() for folder, _ in held})

    def note(self, name: str, key: str):
        """What the latest change noted under ``key``, None without."""
        return self._current(name)["notes"].get(key)

    def change(
        self,
        name: str,
        df: DataFrame,
        part: str | None = None,
        replaced: Collection[str] = (),
        notes: dict | None = None,
        keep_if_empty: bool = False,
        outdated: DataFrame | None = None,
    ) -> DataFrame:
        """Put ``df`` in place of the parts ``replaced`` and beside all others; return the written rows.

        ``part`` is an SQL expression for the name of each row's part (NULL is the part ``none``); without it the
        rows join the part without a name. All rows become visible at once, with the
        table's new version; when there is nothing to write, replace or note, an existing table stays as
        it is, with ``keep_if_empty`` whenever there is nothing to write. ``notes`` are kept with this
        version and later ones. Folders written through this object are deleted once the current
        version and ``KEPT_VERSIONS`` before it don't use them.

        ``outdated`` names rows of ``read_written`` that go, by their key columns, ``HELD_IN`` and, in a column
        ``PART_COLUMN``, their part.
        """
        current = self._current(name)
        version = self._next_version(name)
        self._own.setdefault(name, set()).add(version)
        base = f"v{version:06d}/rows"
        path = f"{self.root}/{name}/{base}"
        if part is None:
            df.write.parquet(path)
            written = {"": base}
        else:
            written = self._write_parts(name, base, df.withColumn(PART_COLUMN, F.coalesce(F.expr(part), F.lit("none"))))
        gone = {} if outdated is None else self._write_parts(name, f"v{version:06d}/outdated", outdated)
        new = {p: [[folder, 0]] for p, folder in written.items()}
        added = self._read_listed(name, {"layouts": [_layout(df.schema)], "parts": new})
        if part is None and added.isEmpty():
            new = {}
        if not new and not gone and self.exists(name) and (keep_if_empty or not notes and not set(replaced) & set(current["parts"])):
            return added
        # Each folder with its own layout; the latest layout is the table's, and so stands last.
        held = {p: [[f, current["layouts"][i] if i >= 0 else i] for f, i in folders] for p, folders in current["parts"].items() if p not in replaced}
        for p, ((folder, _),) in new.items():
            held.setdefault(p, []).append([folder, _layout(df.schema)])
        # Outdated keys have layouts of their own, numbered from the end: the newest stands first.
        keys = current.get("keys", [])
        if gone and (layout := _layout(outdated.drop(PART_COLUMN).schema)) not in keys:
            keys = [layout, *keys]
        for p, folder in gone.items():
            held.setdefault(p, []).append([folder, keys.index(layout) - len(keys)])
        layouts = []
        for layout in [x for folders in held.values() for _, x in folders]:
            if isinstance(layout, dict) and layout not in layouts and layout != _layout(df.schema):
                layouts.append(layout)
        layouts.append(_layout(df.schema))
        parts = {p: [[folder, layouts.index(x) if isinstance(x, dict) else x] for folder, x in folders] for p, folders in held.items()}
        made = Counter(f.rpartition("/")[0] for f in [*written.values(), *gone.values()] if PART_COLUMN in f)
        listing = {"layouts": layouts, "parts": parts, "keys": keys, "notes": current["notes"] | (notes or {}), "folders": current.get("folders", {}) | made}
        self._publish(name, version, listing)
        return added

    def _write_parts(self, name: str, base: str, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` below ``base`` by ``PART_COLUMN`` and return the folder of each part."""
        path = f"{self.root}/{name}/{base}"
        # Rows of a part meet in a few tasks; a large part is spread over several.
        rows.hint("rebalance", PART_COLUMN).write.partitionBy(PART_COLUMN).parquet(path)
        fs, folder, _ = self._fs_and_path(path)
        found = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        return {unquote(f.split("=", 1)[1]): f"{base}/{f}" for f in found}

    def _publish(self, name: str, version: int, listing: dict) -> None:
        path = f"{self.root}/{name}/v{version:06d}"
        fs, draft, jvm = self._fs_and_path(f"{path}/_listing")
        stream = fs.create(draft, True)
        stream.write(bytearray(json.dumps(listing).encode()))
        stream.close()
        if not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")):
            raise OSError(f"version {version} of table {name} can't be made visible")
        made = self._changes.setdefault(name, {})
        made[version] = {folder for held in listing["parts"].values() for folder, _ in held}
        recent = sorted(made)[-1 - KEPT_VERSIONS :]
        needed = set().union(*(made[v] for v in recent))
        for old in [v for v in made if v not in recent]:
            for folder in made.pop(old) - needed:
                if int(folder[1:7]) in self._own[name]:
                    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/{folder}"), True)
