"""Slowly changing dimension (SCD Type 2) of client name and license, keyed by passport."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.joins import join_on
from tallyard.operators.ordered import with_lag, with_exclusive_prefix_sum
from tallyard.operators.salting import salted_join_for
from tallyard.operators.skew import apply_by_group_size
from tallyard.plans.landing.clients import CLIENT_LAYOUT, parse_clients
from tallyard.sinks.store import TableStore, Transaction
from tallyard.sources.fixed_width import read_lines
from tallyard.workspace import materialize

_VERSION_COLUMNS = (
    "passport",
    "version_no",
    "full_client_name",
    "license",
    "from_line_no",
)


def update_client_history(store: TableStore, clients: DataFrame) -> None:
    """Load client lines numbered above the ``last_line_no`` high-water mark.

    Previously loaded lines may be replayed. Any other line at or below the mark fails the job,
    since it can no longer be inserted in order; use ``load_client_files`` for batches that are
    each numbered from 1.

    Closed versions are immutable, so ``closed_versions`` is append-only. Only
    ``current_versions`` is read and rewritten.
    """
    if (high_water_mark := store.note("last_line_no")) is not None:
        _require_already_loaded(
            store, clients.filter(F.col("line_no") <= high_water_mark)
        )
        clients = clients.filter(F.col("line_no") > high_water_mark)
    with store.transaction() as txn:
        _append_client_lines(txn, clients)


def load_client_files(store: TableStore, folder: str) -> None:
    """Load a folder of client files, offsetting their line numbers by the high-water mark.

    Files already recorded in ``loaded_files`` with the same name and content are skipped.
    """
    lines = materialize(
        parse_clients(read_lines(store.spark, folder), keep=["file_name"])
    )
    files = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.sum(_content_hash().cast("decimal(20,0)")).alias("checksum"),
    )
    with store.transaction() as txn:
        join = salted_join_for(lines, ["file_name"], deal_by=["line_no"])
        new_lines = join(
            lines, txn.append_new("loaded_files", files), ["file_name"], "left_semi"
        )
        offset_line_no = F.col("line_no") + txn.note("last_line_no", 0)
        _append_client_lines(txn, new_lines.withColumn("line_no", offset_line_no))


def read_client_history(store: TableStore) -> DataFrame:
    """Return closed and current versions; ``to_line_no`` is where the next version starts."""
    closed = store.read("closed_versions").withColumn("is_current", F.lit(False))
    current = store.read("current_versions").withColumn("is_current", F.lit(True))
    return closed.unionByName(current, allowMissingColumns=True)


def _content_hash() -> Column:
    return F.xxhash64(*CLIENT_LAYOUT.fields)


def _compute_fingerprints(clients: DataFrame) -> DataFrame:
    return clients.select("line_no", _content_hash().alias("content"))


def _require_already_loaded(store: TableStore, replayed: DataFrame) -> None:
    (min_line_no,) = replayed.agg(F.min("line_no")).first()
    if min_line_no is None:
        return
    loaded_lines = store.read("loaded_lines").filter(F.col("line_no") >= min_line_no)
    if (
        unmatched := _compute_fingerprints(replayed)
        .join(loaded_lines, loaded_lines.columns, "left_anti")
        .first()
    ):
        raise ValueError(
            f"Line {unmatched.line_no} is new, but later lines are already loaded"
        )


def _append_client_lines(txn: Transaction, clients: DataFrame) -> None:
    # Each line opens at most one version. The current version's number accounts for earlier ones.
    lines = clients.filter("passport != ''").selectExpr(
        "passport",
        "1 AS version_no",
        "full_client_name",
        "license",
        "line_no AS from_line_no",
    )
    events = txn.read("current_versions", like=lines).unionByName(lines)
    versions = materialize(apply_by_group_size(events, ["passport"], _build_versions))
    loaded_lines, *_ = txn.together(
        lambda: txn.append("loaded_lines", _compute_fingerprints(clients)),
        lambda: txn.append(
            "closed_versions", versions.filter("to_line_no IS NOT NULL")
        ),
        lambda: txn.replace(
            "current_versions", versions.filter("to_line_no IS NULL").drop("to_line_no")
        ),
    )
    if (last_line_no := loaded_lines.agg(F.max("line_no")).first()[0]) is not None:
        txn.set_note("last_line_no", last_line_no)


def _build_versions(events: DataFrame, small_groups: bool) -> DataFrame:
    window_args = {
        "order_by": "from_line_no",
        "keys": ["passport"],
        "small_groups": small_groups,
    }
    tracked_attrs = F.struct("full_client_name", "license")
    with_previous = with_lag(events, "previous", tracked_attrs, **window_args)
    version_starts = with_previous.filter(
        ~tracked_attrs.eqNullSafe(F.col("previous"))
    ).drop("previous")
    if not small_groups:
        version_starts = materialize(version_starts)
    versions = with_exclusive_prefix_sum(
        version_starts, "earlier", "version_no", **window_args
    ).withColumn("version_no", F.expr("int(earlier + version_no)"))
    if small_groups:
        next_start = F.lead("from_line_no").over(
            Window.partitionBy("passport").orderBy("from_line_no")
        )
        return versions.select(*_VERSION_COLUMNS, next_start.alias("to_line_no"))
    versions = materialize(versions.select(*_VERSION_COLUMNS))
    version_ends = versions.selectExpr(
        "passport", "version_no - 1 AS version_no", "from_line_no AS to_line_no"
    )
    return join_on(versions, version_ends, ["passport", "version_no"])
