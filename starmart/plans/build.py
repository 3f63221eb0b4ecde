"""The stored star: nightly rebuild, daily loads, corrections, new code lists and compaction.

A star is a :class:`~starmart.sources.store.TableStore`: every run writes new
folders and publishes them together at its end, so readers always see one
whole star, and a run that was stopped can simply run again.

The stored fact table also holds what its keys are made of, the raw port and
country codes, and when each record landed.  Dimensions and later changes come
from these columns, so no run reads raw records twice.  Readers of the star
don't see them, and Parquet doesn't read them for a query.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.expressions import to_int
from starmart.operators.quality import raise_on_failure
from starmart.operators.relational import latest_per_key
from starmart.plans import checks, queries
from starmart.plans.staging import decoding_lookups, stage_airports, stage_arrivals, stage_cities
from starmart.plans.star import DESTINATION, DIM_NATURAL_KEYS, FLIGHT, PERSON, dim_airport, dim_destination, dim_flight, dim_person, fact_immigration
from starmart.sources.files import new_run_dir, register_views, run_concurrently, scan_parquet, sink_parquet_overwrite, write_and_reload
from starmart.sources.schemas import (
    CODE_LABELS,
    DIM_AIRPORT,
    DIM_DESTINATION,
    DIM_FLIGHT,
    DIM_PERSON,
    FACT_IMMIGRATION,
    STAGED_AIRPORTS,
    STAGED_ARRIVALS,
    STAGED_CITIES,
)
from starmart.sources.store import EVERY_DAY, Edition, Part, TableStore

STAGED_TABLES = ("staged_arrivals", "staged_cities", "staged_airports")
DIMENSIONS = ("person", "destination", "flight", "airport")
STAR = ("immigration", *DIMENSIONS)

#: Parts of a dimension that loads add before they merge them, so that the next load opens few files.
_DIMENSION_PARTS = 24

#: Landing days whose fact rows are stored before the star takes up the first of them.
_DAYS_AHEAD = 16

#: What readers see of each table.
STAR_SCHEMAS = {"immigration": FACT_IMMIGRATION, "person": DIM_PERSON, "destination": DIM_DESTINATION, "flight": DIM_FLIGHT, "airport": DIM_AIRPORT}

# Staged columns that the stored fact keeps: parts of its keys, raw codes, and the time of landing.
_KEY_PARTS = ("destination_city", "destination_state", "person_birth", "person_gender", "person_country", "airline", "flightnumber")
_CODES = ("i94port", "i94res", "landed_at")
_STORED = T.StructType([
    *FACT_IMMIGRATION, *[f for f in STAGED_ARRIVALS if f.name in _KEY_PARTS], T.StructField("i94port", T.StringType()),
    T.StructField("i94res", T.DoubleType()), T.StructField("landed_at", T.TimestampNTZType()), T.StructField("landing_day", T.DateType())])

_SCHEMAS = STAR_SCHEMAS | {
    "immigration": _STORED, "airport": T.StructType([*DIM_AIRPORT, T.StructField("city", T.StringType()), T.StructField("state", T.StringType())]),
    "staged_arrivals": STAGED_ARRIVALS, "staged_cities": STAGED_CITIES, "staged_airports": STAGED_AIRPORTS, "code_labels": CODE_LABELS}


def star_store(spark: SparkSession, root: str) -> TableStore:
    """The store of a star under ``root``."""
    return TableStore(spark, root, _SCHEMAS)


def star_tables(store: TableStore, edition: Edition) -> dict[str, DataFrame]:
    """The five tables of an edition, as readers see them."""
    return {name: store.read(name, edition.get(name, ())).select(*STAR_SCHEMAS[name].names) for name in STAR}


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star last published under ``root``, exposed to SQL by name."""
    store = star_store(spark, root)
    number, edition = store.latest()
    if not number:
        raise FileNotFoundError(f"no star has been published under {root}")
    star = star_tables(store, edition)
    register_views(spark, star)
    return star


def _stored_fact(staged: DataFrame) -> DataFrame:
    return fact_immigration(staged, keep=_KEY_PARTS + _CODES).withColumn("landing_day", F.to_date("landed_at"))


def _write_tables(store: TableStore, tables: Mapping[str, DataFrame]) -> dict[str, list[Part]]:
    return {name: [part] for name, part in run_concurrently({name: lambda name=name: store.write(name, tables[name]) for name in tables}).items()}


def _write_dimensions(store: TableStore, fact: DataFrame, cities: DataFrame, airports: DataFrame) -> dict[str, list[Part]]:
    """Store the dimensions of staged or stored fact rows.

    Airports are looked up for the stored destinations, which have every place, not for the facts again.
    """
    written = _write_tables(store, {"person": dim_person(fact), "destination": dim_destination(fact, cities), "flight": dim_flight(fact)})
    places = store.read("destination", written["destination"]).withColumnsRenamed({"city": "destination_city", "state": "destination_state"})
    return written | _write_tables(store, {"airport": dim_airport(places, airports, with_place=True)})


# Full rebuild ---------------------------------------------------------------

def write_star(store: TableStore, raw_arrivals: DataFrame, code_labels: DataFrame, raw_cities: DataFrame, raw_airports: DataFrame) -> dict[str, list[Part]]:
    """Store three staged and five star tables beside those that readers see; returns them as an edition to publish.

    The fact lies in one folder per arrival date, so a query for a day reads
    only its own.  Adaptive execution deals out the raw records by date, a large
    date to several files; keys, which are long and hardly compress, are made
    afterwards.  Each file is sorted by flight, so that equal keys are stored
    side by side.
    """
    by_date = stage_arrivals(raw_arrivals.hint("rebalance", "dtadfile"), code_labels, keep=_CODES)
    staged = run_concurrently({
        "fact": lambda: store.write("immigration", _stored_fact(by_date.sortWithinPartitions("arrival_date", "airline", "flightnumber")), [EVERY_DAY], by_date=True),
        "staged_arrivals": lambda: store.write("staged_arrivals", stage_arrivals(raw_arrivals, code_labels)),
        "staged_cities": lambda: store.write("staged_cities", stage_cities(raw_cities)),
        "staged_airports": lambda: store.write("staged_airports", stage_airports(raw_airports)),
        "code_labels": lambda: store.write("code_labels", code_labels),
    })
    edition = {name: [part] for name, part in staged.items() if name != "fact"} | {"immigration": [staged["fact"]]}
    arrivals, cities, airports = (store.read(name, edition[name]) for name in STAGED_TABLES)
    return edition | _write_dimensions(store, arrivals, cities, airports)


def build_star_tables(spark: SparkSession, raw_arrivals: DataFrame, code_labels: DataFrame, raw_cities: DataFrame,
                      raw_airports: DataFrame, out_root: str, check: bool = True) -> DataFrame:
    """Full rebuild of the star under ``out_root``; returns the row count of every table.

    The new star replaces the one that readers see, all tables at once, only
    if it passes the quality checks; else this raises, and they keep theirs.
    """
    store = star_store(spark, out_root)
    number, _ = store.latest()
    edition = write_star(store, raw_arrivals, code_labels, raw_cities, raw_airports)
    star = star_tables(store, edition)
    if check:
        raise_on_failure(checks.star_quality_report(star))
    store.publish(edition, number)
    register_views(spark, star)
    return queries.table_sizes({name: store.read(name, edition[name]) for name in STAGED_TABLES} | star, STAGED_TABLES + STAR)


def publish_if_sound(spark: SparkSession, raw_arrivals: DataFrame, code_labels: DataFrame, raw_cities: DataFrame,
                     raw_airports: DataFrame, out_root: str) -> int:
    """Rebuild the star, and show it to readers only if it passes all quality checks; returns how many failed."""
    store = star_store(spark, out_root)
    number, _ = store.latest()
    edition = write_star(store, raw_arrivals, code_labels, raw_cities, raw_airports)
    failed = checks.star_quality_report(star_tables(store, edition)).where("NOT passed").count()
    if not failed:
        store.publish(edition, number)
    return failed


# Daily loads ----------------------------------------------------------------

def landing_batch(raw_arrivals: DataFrame, *days: dt.date | str) -> DataFrame:
    """Raw records that landed on one of ``days``.

    Written as ranges on ``landed_at`` so Parquet row-group statistics can
    skip data of other days; a raw zone split by landing day (see
    ``starmart.sources.landing``) skips their folders.
    """
    def landed(day: dt.date | str) -> Column:
        if "landing_day" in raw_arrivals.columns:
            return F.col("landing_day") == F.lit(str(day)).cast("date")
        start = F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
        end = F.lit(f"{dt.date.fromisoformat(str(day)) + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
        return (F.col("landed_at") >= start) & (F.col("landed_at") < end)

    return raw_arrivals.filter(reduce(or_, map(landed, days)))


def landing_days(raw_arrivals: DataFrame) -> list[dt.date]:
    """The distinct landing days of the raw records, ascending (one row per day)."""
    days = raw_arrivals.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d")
    return [r["d"] for r in days.collect()]


def _new_dimension_rows(store: TableStore, edition: Edition, fact: DataFrame, cities: DataFrame, airports: DataFrame) -> dict[str, dict[str, Part]]:
    """By landing day, parts with the dimension rows whose natural key, NULLs equal, first comes with ``fact`` rows of that day.

    ``edition`` has none of these keys.  One pass serves the rows of many days.
    The facts are read once for persons, places and flights each; what follows
    works on their distinct keys.
    """
    def first_days(parts: Sequence[str]) -> DataFrame:
        return write_and_reload(fact.groupBy(*parts).agg(F.min("landing_day").alias("_first")), new_run_dir(store.spark, "keys"))

    def new(name: str, rows: DataFrame, found: DataFrame) -> dict[str, Part]:
        keys = DIM_NATURAL_KEYS[name]
        known = store.read(name, edition.get(name, ())).select(*[F.col(c).alias(f"_{c}") for c in keys])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
        return store.write_by_day(name, rows.join(known, same, "left_anti").join(found.toDF(*[f"_{c}" for c in keys], "_first"), same), "_first")

    found = run_concurrently({key.name: lambda key=key: first_days(key.parts) for key in (PERSON, DESTINATION, FLIGHT)})
    # Flights grow with the data, and their stored keys take so little space that Spark would broadcast them.
    persons, places, flights = found["person"], found["destination"], found["flight"].hint("merge")
    tables = {"person": (dim_person(persons), persons), "destination": (dim_destination(places, cities), places),
              "flight": (dim_flight(flights), flights), "airport": (dim_airport(places, airports, with_place=True), places)}
    written = run_concurrently({name: lambda name=name: new(name, *tables[name]) for name in tables})
    return {day: {name: parts[day] for name, parts in written.items() if day in parts} for day in {d for parts in written.values() for d in parts}}


def _merged(store: TableStore, name: str, parts: Sequence[Part]) -> DataFrame:
    """The rows of some parts of a table, dealt out anew for files of a fair size.

    They are dealt out by key: without one, Spark first sorts all rows of a task, in memory or on disk, to deal them out in turn.
    """
    return store.read(name, parts).hint("rebalance", *DIM_NATURAL_KEYS.get(name, ["immigration_id"]))


def _with_dimension_rows(store: TableStore, edition: Edition, new: Mapping[str, Part]) -> dict[str, list[Part]]:
    """All parts of the dimensions in ``new`` with its part added; many earlier ones are merged."""
    def add(name: str) -> list[Part]:
        parts = list(edition.get(name, ()))
        if len(parts) >= _DIMENSION_PARTS:
            parts = [store.write(name, _merged(store, name, parts))]
        return [*parts, new[name]]

    return run_concurrently({name: lambda name=name: add(name) for name in new})


def _store_landing_day(store: TableStore, raw_arrivals: DataFrame, code_labels: DataFrame, day: dt.date | str, lookups: tuple[DataFrame, DataFrame] | None) -> Part:
    """Store the fact rows of the records that landed on ``day``; readers don't see them yet."""
    fact = _stored_fact(stage_arrivals(landing_batch(raw_arrivals, day), code_labels, lookups=lookups, keep=_CODES))
    # Files of a raw zone split by day have a fair size already.
    return store.write("immigration", fact if "landing_day" in raw_arrivals.columns else fact.hint("rebalance"), [str(day)])


def _store_latest_versions(store: TableStore, raw_arrivals: DataFrame, code_labels: DataFrame, days: Iterable[dt.date | str],
                           lookups: tuple[DataFrame, DataFrame] | None) -> dict[str, Part]:
    """Store, for each of ``days``, the fact rows of the latest version that landed on it of each record; days without records have no part.

    All days share one shuffle.  It moves raw records; their keys are made afterwards.
    """
    batch = landing_batch(raw_arrivals, *days).withColumn("landing_day", F.to_date("landed_at"))
    latest = latest_per_key(batch, ["cicid", "landing_day"], "landed_at").hint("rebalance", "landing_day")
    return store.write_by_day("immigration", _stored_fact(stage_arrivals(latest, code_labels, lookups=lookups, keep=_CODES)), "landing_day")


def load_landing_day(spark: SparkSession, raw_arrivals: DataFrame, code_labels: DataFrame, staged_cities: DataFrame, staged_airports: DataFrame,
                     star_root: str, day: dt.date | str, lookups: tuple[DataFrame, DataFrame] | None = None, part: Part | None = None,
                     dimension_rows: Mapping[str, Part] | None = None) -> None:
    """Add all raw records that landed on ``day`` to the star at ``star_root``.

    New dimension rows are added and the fact rows of that landing day are
    replaced, in one step for readers.  So a rerun changes nothing, and a
    load that was stopped leaves nothing behind.  Records filed or arriving
    long before their landing day load like any other.  ``part`` and
    ``dimension_rows`` hold the day's fact rows and the dimension rows that
    they need, if these are stored already.
    """
    store = star_store(spark, star_root)
    number, edition = store.latest()
    part = part or _store_landing_day(store, raw_arrivals, code_labels, day, lookups)
    if dimension_rows is None:
        dimension_rows = _new_dimension_rows(store, edition, store.read("immigration", [part]), staged_cities, staged_airports).get(str(day), {})
    others = [rest for p in edition.get("immigration", ()) if (rest := p.without(str(day)))]
    store.publish({**edition, **_with_dimension_rows(store, edition, dimension_rows), "immigration": [*others, part]}, number)


@dataclass
class _Versions:
    """Stored versions of records that arrive on some days.

    ``rows``: id of the record, when the arriving version landed (``_at``) and on what day.
    By day, ``changed`` has the parts of the fact with versions that its records replace;
    ``known`` has the days with records of which the fact holds this version or a newer one.
    """

    rows: DataFrame
    changed: dict[str, set[str]]
    known: set[str]

    def follow(self, old: Part, new: Part) -> None:
        """Take note that ``new`` has the rows of ``old`` from now on."""
        for folders in self.changed.values():
            if old.folder in folders:
                folders.add(new.folder)


def _stored_versions(store: TableStore, parts: Sequence[Part], arriving: Mapping[str, Part]) -> _Versions:
    """Versions in the fact's ``parts``, and on earlier days of ``arriving``, of the records that arrive on each day.

    Only ids and times are compared, for all days at once.
    """
    records = store.read("immigration", list(arriving.values())).select(F.col("immigration_id").alias("_id"), F.col("landed_at").alias("_at"), F.col("landing_day").alias("_day"))
    new = [p for p in arriving.values() if p not in parts]  # a day may come again with the part that the fact has of it
    there = ~F.col("_folder").isin([p.folder for p in new]) | (F.col("landing_day") < F.col("_day"))
    found = (store.read("immigration", [*parts, *new], with_folder=True).join(records, F.col("immigration_id") == F.col("_id")).where(there)
             .select("_id", "_at", "_day", "_folder", (F.col("landed_at") < F.col("_at")).alias("_replaced")))
    seen, path = Observation(), new_run_dir(store.spark, "versions")
    sink_parquet_overwrite(found.observe(seen, F.collect_set(F.struct("_day", "_folder", "_replaced")).alias("found")), path)
    versions = _Versions(scan_parquet(store.spark, path, found.schema), defaultdict(set), set())
    for day, folder, replaced in seen.get.get("found") or ():
        versions.changed[str(day)].add(folder) if replaced else versions.known.add(str(day))
    return versions


def merge_landing_day(spark: SparkSession, raw_arrivals: DataFrame, code_labels: DataFrame, staged_cities: DataFrame, staged_airports: DataFrame,
                      star_root: str, day: dt.date | str, lookups: tuple[DataFrame, DataFrame] | None = None, part: Part | None = None,
                      dimension_rows: Mapping[str, Part] | None = None, versions: _Versions | None = None) -> None:
    """Bring the star at ``star_root`` up to date with the records that landed on ``day``: one fact row per record, its latest version.

    A newer version replaces the stored row, whatever day that came with; an
    older one changes nothing, so days may come in any order and again.  Only
    parts of the fact that hold a replaced row are written anew.  ``part``
    holds the day's fact rows, the latest version of each, ``dimension_rows``
    the dimension rows that they need, and ``versions`` what the fact has of
    the same records, if these were prepared already.
    """
    store = star_store(spark, star_root)
    number, edition = store.latest()
    parts = list(edition.get("immigration", ()))
    part = part or _store_latest_versions(store, raw_arrivals, code_labels, [day], lookups).get(str(day))
    if part is None:
        return
    versions = versions or _stored_versions(store, parts, {str(day): part})
    own = versions.rows.where(F.col("_day") == F.lit(str(day)).cast("date"))
    same = F.col("immigration_id") == F.col("_id")
    if str(day) in versions.known:
        news = store.read("immigration", [part]).join(own.where("NOT _replaced"), same, "left_anti")
        stored = store.write("immigration", news.hint("rebalance"), [str(day)])
        versions.follow(part, stored)
        part = stored
        if not dimension_rows and store.read("immigration", [part]).isEmpty():
            return
    rewritten = _rewrite(store, parts, versions.changed.get(str(day), set()), lambda rows: rows.join(own, same & (F.col("landed_at") < F.col("_at")), "left_anti"))
    for old, new in zip(parts, rewritten):
        versions.follow(old, new)
    if dimension_rows is None:
        dimension_rows = _new_dimension_rows(store, edition, store.read("immigration", [part]), staged_cities, staged_airports).get(str(day), {})
    store.publish({**edition, **_with_dimension_rows(store, edition, dimension_rows), "immigration": [*rewritten, part]}, number)


def _rewrite(store: TableStore, parts: Sequence[Part], folders: set[str], change: Callable[[DataFrame], DataFrame]) -> list[Part]:
    """``parts`` of the fact with the rows of those in ``folders`` changed, each in a new folder.

    Tasks read whole files of a part and write their rows again, so files keep
    their size and their dates without a shuffle.
    """
    def rewrite(part: Part) -> Part:
        return store.write("immigration", change(store.read("immigration", [part])), part.days, part.by_date)

    new = run_concurrently({p.folder: lambda p=p: rewrite(p) for p in parts if p.folder in folders})
    return [new.get(p.folder, p) for p in parts]


def load_days(spark: SparkSession, raw_arrivals: DataFrame, code_labels: DataFrame, raw_cities: DataFrame, raw_airports: DataFrame,
              star_root: str, days: Sequence[dt.date | str] | None = None, corrections: bool = False) -> dict[str, DataFrame]:
    """Load the given landing days (all by default), in ascending order, and return the star.

    With ``corrections`` each record has one fact row, its latest version (see
    :func:`merge_landing_day`); otherwise every raw record has one.  Cities,
    airports and code lists are prepared once and shared by all days.  The fact
    rows of the next days are stored side by side, as no day's depend on
    another's, and so are the dimension rows that each day is the first to need.
    Earlier versions of these days' records are looked up together as well;
    the star then takes up one day after the other.
    """
    store = star_store(spark, star_root)
    number, edition = store.latest()
    edition |= _write_tables(store, {"staged_cities": stage_cities(raw_cities), "staged_airports": stage_airports(raw_airports), "code_labels": code_labels})
    store.publish(edition, number)
    cities, airports, labels = (store.read(name, edition[name]) for name in ("staged_cities", "staged_airports", "code_labels"))
    lookups = tuple(write_and_reload(codes, new_run_dir(spark, "codes")) for codes in decoding_lookups(labels))
    load = merge_landing_day if corrections else load_landing_day
    pending = sorted(days if days is not None else landing_days(raw_arrivals), key=str)
    for start in range(0, len(pending), _DAYS_AHEAD):
        ahead = pending[start:start + _DAYS_AHEAD]
        edition = store.latest()[1]
        if corrections:
            parts = _store_latest_versions(store, raw_arrivals, labels, set(ahead), lookups)
            versions = {"versions": _stored_versions(store, edition.get("immigration", ()), parts)}
        else:
            parts = run_concurrently({str(day): lambda day=day: _store_landing_day(store, raw_arrivals, labels, day, lookups) for day in ahead})
            versions = {}
        new = _new_dimension_rows(store, edition, store.read("immigration", list(parts.values())), cities, airports)
        for i, day in enumerate(map(str, ahead)):
            if day in parts:
                again = day in map(str, ahead[:i])
                load(spark, raw_arrivals, labels, cities, airports, star_root, day, lookups, parts[day], {} if again else new.get(day, {}), **{} if again else versions)
    return star_tables(store, store.latest()[1])


# Upkeep ---------------------------------------------------------------------

def compact_star(spark: SparkSession, star_root: str) -> DataFrame:
    """Merge the small files that daily loads leave; returns rows and files of each table before and after.

    Fact parts are merged by month of landing, and a month only if it has
    more than one, so old months are not written again night after night.
    Days can be loaded or replaced afterwards as before.
    """
    store = star_store(spark, star_root)
    number, edition = store.latest()

    def merged(name: str) -> list[Part]:
        groups: dict[str, list[Part]] = defaultdict(list)
        for part in edition[name]:
            groups[part.folder if EVERY_DAY in part.days else max(part.days, default="")[:7]].append(part)
        return [parts[0] if len(parts) == 1 and not parts[0].stale else
                store.write(name, _merged(store, name, parts), sorted({d for p in parts for d in p.days}), parts[0].by_date)
                for parts in groups.values()]

    compacted = run_concurrently({name: lambda name=name: merged(name) for name in STAR})
    store.publish({**edition, **compacted}, number)
    tables = star_tables(store, compacted)
    files = spark.createDataFrame([(name, store.count_files(name, edition[name]), store.count_files(name, compacted[name])) for name in STAR],
                                  "table_name string, files_before long, files_after long")
    return queries.table_sizes(tables, STAR).join(F.broadcast(files), "table_name").select("table_name", "total", "files_before", "files_after")


def adopt_code_labels(spark: SparkSession, star_root: str, code_labels: DataFrame) -> bool:
    """Bring the star at ``star_root`` up to date with changed port and country lists; returns whether anything changed.

    Only parts of the fact with a record whose port or country now decodes
    differently are written again, from their stored codes.  The dimensions
    are derived anew from the fact, so values that no record has any more go.
    """
    store = star_store(spark, star_root)
    number, edition = store.latest()
    ports, countries = decoding_lookups(code_labels)
    fact = store.read("immigration", edition["immigration"], with_folder=True)

    def decoded(rows: DataFrame) -> DataFrame:
        """Stored fact rows with the new city, state and country as ``_city``, ``_state`` and ``_country``."""
        new_ports = ports.select(F.col("port_code").alias("_port"), F.col("city").alias("_city"), F.col("state").alias("_state"))
        new_countries = countries.select(F.col("code").alias("_code"), F.col("country").alias("_country"))
        return rows.join(new_ports, F.col("i94port") == F.col("_port"), "left").join(new_countries, to_int("i94res") == F.col("_code"), "left")

    new = {"destination_city": "_city", "destination_state": "_state", "person_country": "_country"}
    differs = ~F.struct(*new).eqNullSafe(F.struct(*[F.col(c).alias(old) for old, c in new.items()]))
    folders = {r["_folder"] for r in decoded(fact).where(differs).select("_folder").distinct().collect()}
    if not folders:
        return False

    def revised(rows: DataFrame) -> DataFrame:
        return fact_immigration(decoded(rows).withColumns({old: F.col(c) for old, c in new.items()}), keep=(*_KEY_PARTS, *_CODES, "landing_day"))

    parts = _rewrite(store, edition["immigration"], folders, revised)
    cities, airports = (store.read(name, edition[name]) for name in ("staged_cities", "staged_airports"))
    dimensions = _write_dimensions(store, store.read("immigration", parts), cities, airports)
    store.publish({**edition, **dimensions, "immigration": parts, "code_labels": [store.write("code_labels", code_labels)]}, number)
    return True
