"""Exactly-once ingestion of CSV lines into a typed table, a quarantine table and a ledger."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import money
from txrisk.operators.joins import lookup_join
from txrisk.schema import AMOUNT, PAYMENT_COLUMNS, PAYMENT_ID
from txrisk.session import run_concurrently
from txrisk.sources.csv_files import (
    FILE_ID,
    MODIFIED_MILLIS,
    add_line_numbers,
    read_text,
)
from txrisk.sources.payment_csv import (
    DELIVERY_ORDER,
    MISSING_FIRST_LINE,
    classify_lines,
)
from txrisk.storage.files import AnyPath, Location
from txrisk.storage.scratch import cached, materialize, scratch_scope
from txrisk.storage.stores import NumberedFolders
from txrisk.storage.tables import require_non_empty

_RAW_LINE = (*DELIVERY_ORDER, "line_text")
_LEDGER_INPUT = ("file_id", "line_no", "outcome", PAYMENT_ID, AMOUNT)
# Write a full ledger snapshot at this interval to limit the number of folders a read opens.
_LOADS_PER_FULL_LEDGER = 24


def _build_ledger(classified_df: DataFrame) -> DataFrame:
    """Aggregate ingestion statistics for each file."""
    record_exprs = (
        f"if(outcome = 'record', {c}, NULL) AS {c}" for c in (PAYMENT_ID, AMOUNT)
    )
    return (
        classified_df.selectExpr("file_id", "outcome", *record_exprs)
        .groupBy("file_id")
        .agg(
            F.expr("bool_or(outcome = 'header') AS header_ok"),
            F.expr("count(*) AS line_count"),
            F.expr("count_if(outcome = 'record') AS record_count"),
            F.expr("count_if(outcome IN ('bad', 'waiting')) AS bad_count"),
            F.expr(f"count(DISTINCT {PAYMENT_ID}) AS id_count"),
            F.expr(f"{money.total(AMOUNT)} AS amount_total"),
        )
    )


def _get_latest_ledger_entries(ledger: DataFrame) -> DataFrame:
    """Return the latest ledger entry for each file, identified by the highest line count."""
    latest_entry = F.max_by(F.struct(*ledger.columns[1:]), "line_count").alias("entry")
    return ledger.groupBy("file_id").agg(latest_entry).select("file_id", "entry.*")


def filter_by_files(
    df: DataFrame, files: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``file_id`` is in the distinct ``files``, or drop them with 'left_anti'."""
    return lookup_join(df, files.select("file_id"), "file_id", how)


class DeliveryStore:
    """Store for ingested records, quarantined lines and the per-file ledger.

    Loads are atomic and idempotent, so an interrupted or repeated load never loses or duplicates
    data. A file may arrive in parts, in any order. Lines that arrive before their file's header
    stay in quarantine until it is loaded.
    ``names`` provides additional column aliases that headers may use.
    """

    def __init__(self, folder: Location, names: Mapping[str, str] | None = None):
        self.folder = folder
        self.names = names
        self._loads = NumberedFolders(folder, "load")

    def _read(
        self, table_name: str, load_ids: Sequence[int] | None = None
    ) -> DataFrame:
        if not (load_ids := load_ids or self._loads.numbers()):
            raise FileNotFoundError(f"nothing has been loaded into {self.folder}")
        return self.folder.spark.read.parquet(
            *((self._loads[load_id] / table_name).path for load_id in load_ids)
        )

    def is_empty(self) -> bool:
        return not self._loads.numbers()

    def records(self) -> DataFrame:
        return self._read("records")

    def quarantine(self) -> DataFrame:
        buffered_df = self._read("held")
        missing_header_df = filter_by_files(
            buffered_df, buffered_df.filter("line_no = 1"), "left_anti"
        )
        missing_header_df = missing_header_df.withColumn(
            "reason", F.lit(MISSING_FIRST_LINE)
        )
        return self._read("quarantine").unionByName(missing_header_df)

    def ledger(self) -> DataFrame:
        last_id = self._loads.last_number()
        loads_since_snapshot = range(
            max(last_id - last_id % _LOADS_PER_FULL_LEDGER, 1), last_id + 1
        )
        entries = self._read("ledger", loads_since_snapshot)
        return (
            _get_latest_ledger_entries(entries)
            if len(loads_since_snapshot) > 1
            else entries
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``file_id`` has not been loaded."""
        return (
            df if self.is_empty() else filter_by_files(df, self.ledger(), "left_anti")
        )

    def _earlier_parts(self, lines: DataFrame) -> tuple[DataFrame, DataFrame] | None:
        """Return previously processed and buffered lines for the files in ``lines``, if any."""
        if self.is_empty():
            return None
        known_files = materialize(
            filter_by_files(lines.select("file_id").distinct(), self.ledger())
        )
        if known_files.isEmpty():
            return None
        valid_df = self.records().withColumn("outcome", F.lit("record"))
        invalid_df = (
            self._read("quarantine")
            .withColumn("outcome", F.lit("bad"))
            .filter("line_no > 1")
        )
        processed_df = valid_df.unionByName(
            invalid_df, allowMissingColumns=True
        ).select(*_LEDGER_INPUT)
        return tuple(
            materialize(filter_by_files(df, known_files))
            for df in (processed_df, self._read("held"))
        )

    def load(self, lines: DataFrame) -> None:
        """Parse and store new lines, skipping any that were already loaded."""
        with scratch_scope(lines.sparkSession):
            new_df = pending_df = lines.selectExpr(*_RAW_LINE, "true AS is_new")
            processed_df = None
            if existing_parts := self._earlier_parts(new_df):
                processed_df, buffered_df = existing_parts
                join_keys = ["file_id", "line_no"]
                existing_keys = processed_df.select(*join_keys).union(
                    buffered_df.select(*join_keys)
                )
                new_df = materialize(new_df.join(existing_keys, join_keys, "left_anti"))
                replay_df = buffered_df.join(
                    processed_df, join_keys, "left_anti"
                ).withColumn("is_new", F.lit(False))
                pending_df = new_df.unionByName(replay_df)
            if not new_df.isEmpty():
                self._store(pending_df, processed_df)

    def _store(self, pending_df: DataFrame, processed_df: DataFrame | None) -> None:
        """Parse and write lines whose header has arrived. Buffer headers and lines awaiting one."""
        parsed_df = classify_lines(pending_df, self.names).withColumns(
            {
                "line_text": F.expr("if(outcome = 'record', NULL, line_text)"),
                "outcome": F.expr(
                    f"if(reason = '{MISSING_FIRST_LINE}', 'waiting', outcome)"
                ),
            }
        )
        load_id = self._loads.last_number() + 1
        with cached(parsed_df) as classified_df, self._loads[
            load_id
        ].publish() as staging_dir:
            ledger_input = classified_df.select(*_LEDGER_INPUT)
            ledger = _build_ledger(
                ledger_input
                if processed_df is None
                else ledger_input.union(processed_df)
            )
            if load_id % _LOADS_PER_FULL_LEDGER == 0:
                ledger = _get_latest_ledger_entries(ledger.union(self.ledger()))
            valid_df = classified_df.filter("outcome = 'record'")
            invalid_df = classified_df.filter(
                "outcome = 'bad' AND (is_new OR line_no > 1)"
            )
            buffered_df = classified_df.filter(
                "is_new AND (line_no = 1 OR outcome = 'waiting')"
            )
            tables = {
                "records": valid_df.select(*DELIVERY_ORDER, *PAYMENT_COLUMNS),
                "quarantine": invalid_df.select(*DELIVERY_ORDER, "reason", "line_text"),
                "held": buffered_df.select(*_RAW_LINE),
                "ledger": ledger,
            }
            writes = (
                partial(df.write.parquet, (staging_dir / name).path)
                for name, df in tables.items()
            )
            run_concurrently(self.folder.spark, writes)

    def feed(self, consumer: str, process_batch: Callable[[DataFrame], None]) -> None:
        """Pass the records loaded since the consumer's last checkpoint to ``process_batch``.

        Records are redelivered after a failure, so ``process_batch`` must be idempotent.
        """
        checkpoints = NumberedFolders(self.folder / "consumed" / consumer, "load")
        last_committed = checkpoints.last_number()
        if pending_ids := [
            load_id for load_id in self._loads.numbers() if load_id > last_committed
        ]:
            with scratch_scope(self.folder.spark):
                process_batch(self._read("records", pending_ids))
            checkpoints[pending_ids[-1]].write_text("")


def ingest_lines(
    lines: DataFrame, output: AnyPath, names: Mapping[str, str] | None = None
) -> DeliveryStore:
    """Load a DataFrame of CSV lines into the store at ``output``."""
    require_non_empty(lines, "the CSV delivery")
    store = DeliveryStore(Location(lines.sparkSession, output), names)
    store.load(lines)
    return store


def ingest_folder(
    spark: SparkSession,
    csv_folder: AnyPath,
    output: AnyPath,
    names: Mapping[str, str] | None = None,
) -> DeliveryStore:
    """Incrementally load a folder of CSV files with headers.

    Files modified before the oldest new file are skipped without being opened.
    """
    source = Location(spark, csv_folder)
    store = DeliveryStore(Location(spark, output), names)
    raw_df = read_text(spark.read, source.path) if source.exists() else None
    require_non_empty(raw_df, f"the CSV folder {source}")
    metadata_exprs = f"{FILE_ID} AS file_id", f"{MODIFIED_MILLIS} AS modified"
    files = spark.read.load(source.path, "binaryFile").selectExpr(*metadata_exprs)
    [(oldest_new_mtime,)] = store.unseen(files).agg(F.min("modified")).collect()
    if oldest_new_mtime is not None:
        with scratch_scope(spark):
            store.load(
                store.unseen(
                    add_line_numbers(
                        read_text(spark.read, source.path, oldest_new_mtime)
                    )
                )
            )
    return store
