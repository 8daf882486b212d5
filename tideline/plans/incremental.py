"""Apply the readings feed to the curated table one arrival day at a time.

The state of the table is one write-once part per arrival day: the day's rows
cleaned and reduced to one row per key. A part is named after its day and after
what it was made from, the number of feed rows and a digest of them. A day that
has grown since, or whose rows have changed, so gets a new part, while all other
days are left alone, and parts that no longer match the feed aren't read.

Days are too small to deserve a job and a scan of the feed each, so one job writes
the parts of many days in a row, and then records them one by one.

The merge rule -- a key is replaced only by a later ``loaded_at``, or an
equal one with a larger ``reading_id``, and ``first_loaded_at`` is the
earliest arrival -- is associative, commutative and idempotent. Applying the
batches in day order, resuming after a stop, or redoing a batch whose commit
marker was never written therefore all give the table a full rebuild gives.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import ntz
from tideline.operators.cleaning import normalize_readings
from tideline.operators.lookup import lookup_side
from tideline.session import code_fingerprint, state_folder
from tideline.sources.commit import commit, committed_path, list_committed
from tideline.sources.tables import read_table

KEY = ("station", "variable", "ts")
SCHEMA = ("station string, variable string, ts timestamp_ntz, value double, reading_id bigint, "
          "loaded_at timestamp_ntz, first_loaded_at timestamp_ntz")
COLUMNS = ["station", "variable", "ts", "value", "reading_id", "loaded_at", "first_loaded_at"]
#: A job takes at least so many rows, and at least this share of all that are pending.
JOB_ROWS, JOB_SHARE = 2_000_000, 1 / 8


class Batch(NamedTuple):
    """An arrival day, its part's name and its feed rows."""

    day: dt.date
    name: str
    rows: int


def reduce_versions(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per key (and value of ``keys``): the winning version, and the earliest arrival."""
    agg = rows.groupBy(*keys, *KEY).agg(
        F.max_by(F.struct("value", "reading_id", "loaded_at"), F.struct("loaded_at", "reading_id")).alias("w"),
        F.min("first_loaded_at").alias("first_loaded_at"))
    return agg.select(*keys, *KEY, "w.value", "w.reading_id", "w.loaded_at", "first_loaded_at")


def clean_batch(raw: DataFrame, known_variables: DataFrame) -> DataFrame:
    """Cleaned feed rows with known variables (a ``variable`` column), shaped
    like the table."""
    norm = normalize_readings(raw).join(known_variables, "variable", "left_semi")
    return norm.select(*KEY, "value", "reading_id", "loaded_at", F.col("loaded_at").alias("first_loaded_at"))


def rules_digest(sensor_vars: DataFrame) -> str:
    """Digest of what decides which rows a merged day keeps: the known variables and the library's code."""
    known = sensor_vars.agg(F.sha2(F.to_json(F.array_sort(F.collect_set("variable"))), 256)).head()[0]
    return hashlib.sha256(f"{known}{code_fingerprint()}".encode()).hexdigest()[:8]


def arrival_batches(raw: DataFrame, rules: str) -> list[Batch]:
    """The arrival days in order (one small row per day)."""
    digest = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))
    days = (raw.where("loaded_at is not null").groupBy(F.to_date("loaded_at").alias("day"))
            .agg(F.count("*").alias("rows"), F.hex(F.xxhash64(digest)).alias("digest")).orderBy("day").collect())
    return [Batch(r["day"], f"day={r['day'].isoformat()}-{r['rows']}-{r['digest']}-{rules}", r["rows"]) for r in days]


def bundles(pending: Sequence[Batch]) -> Iterator[list[Batch]]:
    """The batches in order, as many together as make a job worth its while."""
    enough, found = max(JOB_ROWS, JOB_SHARE * sum(b.rows for b in pending)), []
    for batch in pending:
        found.append(batch)
        if sum(b.rows for b in found) >= enough:
            yield found
            found = []
    if found:
        yield found


def write_days(raw: DataFrame, known_variables: DataFrame, batches: Sequence[Batch], folder: str) -> None:
    """Write each batch's part below ``folder`` in one job, then record them in day order."""
    spark, attempt = raw.sparkSession, uuid.uuid4().hex[:12]
    start, end = ntz(f"{batches[0].day} 00:00:00"), ntz(f"{batches[-1].day + dt.timedelta(days=1)} 00:00:00")
    names = lookup_side(spark.createDataFrame([(b.day, b.name.removeprefix("day=")) for b in batches], "arrived date, day string"))
    rows = clean_batch(raw.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)), known_variables)
    rows = rows.withColumn("arrived", F.to_date("loaded_at")).join(names, "arrived")
    (reduce_versions(rows, "day").withColumn("attempt", F.lit(attempt)).hint("rebalance", "day")
     .write.mode("append").partitionBy("day", "attempt").parquet(folder))
    for batch in batches:
        commit(spark, f"{folder}/{batch.name}", f"attempt={attempt}")


def merge_late_readings(raw: DataFrame, sensor_vars: DataFrame, state_dir: str,
                        max_batches: int | None = None) -> DataFrame:
    """Merge every pending arrival-day batch into the table at ``state_dir``
    and return the table.

    ``max_batches`` stops after that many new batches, as a scheduler would
    between runs; the next call resumes with the first batch not committed.
    """
    spark = raw.sparkSession
    # The catalog's size is checked once, not once per batch.
    known = lookup_side(sensor_vars.select("variable"))
    batches = arrival_batches(raw, rules_digest(sensor_vars))
    done = set(list_committed(spark, f"{state_dir}/days"))
    pending = [b for b in batches if b.name not in done][:max_batches]
    for bundle in bundles(pending):
        write_days(raw, known, bundle, f"{state_dir}/days")
    return current_table(spark, state_dir, [b.name for b in batches if b.name in done or b in pending])


def current_table(spark: SparkSession, state_dir: str, parts: list[str]) -> DataFrame:
    """The curated table: the winning version of each key over the given day parts."""
    if not parts:
        return spark.createDataFrame([], SCHEMA)
    paths = [committed_path(spark, f"{state_dir}/days/{name}") for name in parts]
    return reduce_versions(spark.read.schema(SCHEMA).parquet(*paths).select(*COLUMNS)).select(*COLUMNS)


def merge_late_readings_job(spark: SparkSession, root: str) -> DataFrame:
    state = state_folder(spark, "merge_late_readings", f"{root.rstrip('/')}/readings.parquet")
    return merge_late_readings(read_table(spark, root, "readings"), read_table(spark, root, "sensor_vars"), state)
