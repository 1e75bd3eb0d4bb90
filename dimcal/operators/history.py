"""Type 2 slowly changing dimension loads.

A type 2 dimension keeps every version of a key and marks the current one with a flag
(``True``/``False`` or ``'Y'``/``'N'``). Loads return the next state of the dimension:
the old rows with some flags changed, plus the new rows.

Two forms:

- :func:`scd2_sequential` applies changes one by one in change order. Instead of a
  window over each key (one task per key, which a hot key turns into a straggler) it
  finds each key's last change with a map-side-combined ``max`` aggregation and joins that
  one-row-per-key result back; the same result serves to expire the key's old versions.
- :func:`scd2_batch` applies a whole batch at once: expire the current versions of the
  batch's keys, add every batch row as current. Without an order for the batch it refuses one
  in which a key that already has a current version appears twice, because the outcome would
  be ambiguous; with an order, a key's rows are successive versions.

Neither form detects unchanged rows: a resent row becomes a new version. Keys compare with
``=``, so NULL keys never match and their rows stay current.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimcal.operators.joins import DEFAULT_BROADCAST_ROWS, all_not_null
from dimcal.operators.merge import DateLike, as_date
from dimcal.operators.ordering import SEGMENT, in_segments, latest_before, next_in_key_order
from dimcal.sources.workspace import checkpoint_root


@dataclass(frozen=True)
class Flag:
    """The current-version flag of a type 2 dimension: its column and two values."""

    column: str
    current: object = True
    expired: object = False

    def is_current(self) -> Column:
        """True when the row carries exactly the current value (NULL is not current)."""
        return F.col(self.column) == F.lit(self.current)


BOOLEAN_FLAG = Flag("is_valid", True, False)


def yes_no_flag(column: str = "active") -> Flag:
    """A ``'Y'``/``'N'`` flag compared case-sensitively."""
    return Flag(column, "Y", "N")


class DuplicateBatchKeys(ValueError):
    """A set-based load would expire a key's current version more than once."""


_RID = "_rid"
_ORDER = "_order"
_LAST = "_last"
_HIT = "_hit"


def _with_row_id(df: DataFrame) -> DataFrame:
    # A unique, deterministic tiebreak: rows equal in every ordering column (resent
    # copies) still get a total order, so exactly one copy ends up current.
    return df.withColumn(_RID, F.monotonically_increasing_id())


def _one_row_per_key(df: DataFrame) -> DataFrame:
    """``df`` for a join that hashes it.

    A sort join would also sort the other side, where one key can hold a large share of all rows,
    in the memory of the task that has this key.
    """
    return df.hint("shuffle_hash")


def _ordered_versions(
    batch: DataFrame, keys: list[str], order_by: list[str]
) -> tuple[DataFrame, DataFrame]:
    """``batch`` with ``_order`` and its key's ``_last`` order, and the last order of every key.

    ``order_by`` must tell all rows apart. Rows with a NULL key have no last order.
    """
    ordered = batch.withColumn(_ORDER, F.struct(*order_by))
    last = ordered.where(all_not_null(keys)).groupBy(*keys).agg(F.max(_ORDER).alias(_LAST))
    return ordered.join(_one_row_per_key(last), keys, "left"), last


def _is_last_version() -> Column:
    return F.col(_LAST).isNull() | (F.col(_ORDER) == F.col(_LAST))


def scd2_sequential(
    history: DataFrame,
    updates: DataFrame,
    keys: list[str],
    order_by: list[str],
    flag: Flag = BOOLEAN_FLAG,
    total_order: bool = False,
) -> DataFrame:
    """Apply ``updates`` one by one in ``order_by`` order; each expires all versions of its key.

    Result: every history row (all rows of a key present in the updates expired, NULL flags
    included; other keys untouched) plus every update row, copies included. Of a key's
    update rows only the last in change order is current; when the last change was resent,
    exactly one copy is current. Update rows with a NULL key match nothing and are current.
    Columns are the history's; updates supply them by name.

    The changes are read twice and their order compared, so both reads must agree on it. Say
    ``total_order`` if no two rows are equal in ``order_by``; otherwise the changes are
    numbered and checkpointed once, which needs ``spark.checkpoint.dir``.
    """
    columns = history.columns
    data_cols = [c for c in columns if c != flag.column]
    if total_order:
        u, order = updates, order_by
    else:
        checkpoint_root(updates.sparkSession)
        u, order = _with_row_id(updates).checkpoint(eager=True), [*order_by, _RID]
    versions, last = _ordered_versions(u, keys, order)
    new_rows = versions.select(
        *data_cols,
        F.when(_is_last_version(), F.lit(flag.current))
        .otherwise(F.lit(flag.expired))
        .alias(flag.column),
    )
    touched = last.select(*keys, F.lit(True).alias(_HIT))
    old_rows = history.join(_one_row_per_key(touched), keys, "left").select(
        *data_cols,
        F.when(F.col(_HIT).isNotNull(), F.lit(flag.expired))
        .otherwise(F.col(flag.column))
        .alias(flag.column),
    )
    return old_rows.select(*columns).unionByName(new_rows.select(*columns))


def scd2_sequential_with_validity(
    history: DataFrame,
    updates: DataFrame,
    keys: list[str],
    order_by: list[str],
    valid_time: str,
    flag: Flag = BOOLEAN_FLAG,
    validity: tuple[str, str] = ("valid_from", "valid_to"),
    keep: list[str] | None = None,
) -> DataFrame:
    """:func:`scd2_sequential` plus a half-open validity range on every version.

    An update row is valid from its ``valid_time`` to the ``valid_time`` of the key's next
    change in order (copies and equal times give empty ranges); the key's last row is open
    (NULL). History rows have no start; those that were current and whose key changed end
    at the key's earliest change, all others stay open. The next change is found with a
    skew-safe range-partitioned lead, so a key with a huge share of the changes is split.
    ``keep`` names further columns of the updates to return; history rows have NULL there. With
    SEGMENT among them, later steps in the same order need not arrange the rows again.
    """
    valid_from, valid_to = validity
    columns = history.columns
    data_cols = [c for c in columns if c != flag.column]
    keep = keep or []
    u = _with_row_id(updates)
    keyed = u.where(all_not_null(keys))
    order = [*order_by, _RID]
    if SEGMENT in keep:
        keyed = in_segments(keyed, keys, order)
        u = u.withColumn(SEGMENT, F.lit(None).cast("int"))
    ordered = next_in_key_order(keyed, keys, order, valid_time, "_next_time", "_has_next")
    keyed_rows = ordered.select(
        *data_cols,
        F.when(F.col("_has_next"), F.lit(flag.expired)).otherwise(F.lit(flag.current)).alias(
            flag.column
        ),
        F.col(valid_time).alias(valid_from),
        F.col("_next_time").alias(valid_to),
        *keep,
    )
    null_key_rows = u.where(~all_not_null(keys)).select(
        *data_cols,
        F.lit(flag.current).alias(flag.column),
        F.col(valid_time).alias(valid_from),
        F.lit(None).cast(u.schema[valid_time].dataType).alias(valid_to),
        *keep,
    )
    first_change = keyed.groupBy(*keys).agg(F.min(valid_time).alias("_first_time"))
    old_rows = history.join(_one_row_per_key(first_change), keys, "left").select(
        *data_cols,
        F.when(F.col("_first_time").isNotNull(), F.lit(flag.expired))
        .otherwise(F.col(flag.column))
        .alias(flag.column),
        F.lit(None).cast(u.schema[valid_time].dataType).alias(valid_from),
        F.when(flag.is_current(), F.col("_first_time")).alias(valid_to),
        *(F.lit(None).cast(u.schema[c].dataType).alias(c) for c in keep),
    )
    out_cols = [*columns, valid_from, valid_to, *keep]
    return (
        old_rows.select(*out_cols)
        .unionByName(keyed_rows.select(*out_cols))
        .unionByName(null_key_rows.select(*out_cols))
    )


def compact_versions(
    dated: DataFrame,
    keys: list[str],
    order_by: list[str],
    flag: Flag = BOOLEAN_FLAG,
    validity: tuple[str, str] = ("valid_from", "valid_to"),
) -> DataFrame:
    """Merge neighbouring versions of a key that differ in nothing but their validity range.

    ``dated`` is what :func:`scd2_sequential_with_validity` returns with the columns of
    ``order_by`` kept; they must tell a key's versions apart and are not returned. A merged row
    starts with its first version and takes flag and end from its last. NULLs are equal, text
    compares exactly. Versions without a start or with a NULL key stay as they are.
    """
    valid_from, valid_to = validity
    columns = [c for c in dated.columns if c not in (*order_by, SEGMENT)]
    values = [c for c in columns if c not in (*keys, flag.column, *validity)]
    ordered = all_not_null([*keys, valid_from])
    versions = dated.where(ordered).withColumn("_values", F.struct(*values))
    versions = next_in_key_order(versions, keys, order_by, "_values", "_next_values", "_has_next")
    # The version after a run starts the next one, at the time when the run ends.
    ends_run = ~F.col("_has_next") | ~F.col("_values").eqNullSafe(F.col("_next_values"))
    versions = versions.withColumn("_ends_run", ends_run).withColumn(
        "_run_end", F.when(F.col("_ends_run"), F.col(valid_to))
    )
    runs = latest_before(versions, keys, order_by, "_run_end", "_run_start").where("_ends_run")
    first = dated.where(ordered).groupBy(*keys).agg(F.min(valid_from).alias("_first_start"))
    merged = runs.join(first, keys).withColumn(
        valid_from, F.coalesce("_run_start", "_first_start")
    )
    return dated.where(~ordered).select(*columns).unionByName(merged.select(*columns))


def duplicate_batch_keys(
    history: DataFrame, batch: DataFrame, keys: list[str], flag: Flag = BOOLEAN_FLAG
) -> DataFrame:
    """Keys that would make :func:`scd2_batch` fail, with ``n_updates`` and ``n_current``.

    A key is reported when it is non-NULL, appears on two or more batch rows and has at
    least one current version in ``history``. Both counts are map-side combined.
    """
    repeated = (
        batch.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_updates"))
        .where(F.col("n_updates") >= 2)
    )
    current = (
        history.where(flag.is_current())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_current"))
    )
    return repeated.join(current, keys, "inner").select(*keys, "n_updates", "n_current")


def check_batch(
    history: DataFrame, batch: DataFrame, keys: list[str], flag: Flag = BOOLEAN_FLAG
) -> None:
    """Raise :class:`DuplicateBatchKeys` if the batch repeats a key that has a current version.

    The batch's repeated keys are found first; only if there are any is the history read,
    and then only its key and flag columns, streamed past a broadcast of the repeated keys
    when their number is within the broadcast bound.
    """
    repeated = (
        batch.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_updates"))
        .where(F.col("n_updates") >= 2)
    )
    n_repeated = repeated.limit(DEFAULT_BROADCAST_ROWS + 1).count()
    if n_repeated == 0:
        return
    if n_repeated <= DEFAULT_BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    current = history.where(flag.is_current()).select(*keys)
    bad = current.join(repeated, keys, "left_semi").limit(1).collect()
    if bad:
        raise DuplicateBatchKeys(
            f"batch repeats key {bad[0].asDict()} which has a current version; "
            "load it change by change (scd2_sequential) instead"
        )


def scd2_batch(
    history: DataFrame,
    batch: DataFrame,
    keys: list[str],
    flag: Flag = BOOLEAN_FLAG,
    check: bool = True,
    as_of: DateLike = None,
    validity: tuple[str, str] | None = None,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Set-based type 2 load: expire current versions of the batch's keys, add the batch as current.

    History rows whose flag is exactly current and whose key is in the batch are expired;
    rows with other flags (expired, NULL, other spellings) or other keys are unchanged.
    Every batch row is added as current; a key repeated in the batch but new to the history
    yields several current rows. With ``check`` (the default) the batch is first validated
    with :func:`check_batch`. With ``validity=(from_col, to_col)`` expired rows end on
    ``as_of`` and new rows start on it; all other rows get NULL in both.

    With ``order_by``, columns that tell all batch rows apart, a key may repeat in any batch:
    only its last row is added as current, the earlier ones as expired on ``as_of``.
    """
    if check and order_by is None:
        check_batch(history, batch, keys, flag)
    columns = history.columns
    data_cols = [c for c in columns if c != flag.column]
    hits = (
        batch.select(*keys)
        .where(all_not_null(keys))
        .dropDuplicates(keys)
        .withColumn(_HIT, F.lit(True))
    )
    joined = history.join(_one_row_per_key(hits), keys, "left")
    expire = F.col(_HIT).isNotNull() & flag.is_current()
    old_cols = [
        *data_cols,
        F.when(expire, F.lit(flag.expired)).otherwise(F.col(flag.column)).alias(flag.column),
    ]
    superseded = F.lit(False)
    new_rows = batch
    if order_by is not None:
        new_rows, _ = _ordered_versions(batch, keys, order_by)
        superseded = ~_is_last_version()
    new_flag = F.when(superseded, F.lit(flag.expired)).otherwise(F.lit(flag.current))
    new_cols = [*data_cols, new_flag.alias(flag.column)]
    out_cols = list(columns)
    if validity is not None:
        load_date = as_date(as_of)
        valid_from, valid_to = validity
        old_cols += [
            F.lit(None).cast("date").alias(valid_from),
            F.when(expire, load_date).alias(valid_to),
        ]
        new_cols += [load_date.alias(valid_from), F.when(superseded, load_date).alias(valid_to)]
        out_cols += [valid_from, valid_to]
    old_rows = joined.select(*old_cols).select(*out_cols)
    return old_rows.unionByName(new_rows.select(*new_cols).select(*out_cols))


def current_rows(
    dimension: DataFrame,
    flag: Flag = BOOLEAN_FLAG,
    wanted: DataFrame | None = None,
    keys: list[str] | None = None,
) -> DataFrame:
    """Current versions of a dimension, optionally only for the keys listed in ``wanted``.

    The flag must equal the current value exactly. ``wanted`` may repeat keys; each
    dimension row still appears once (a semi join on de-duplicated keys).
    """
    current = dimension.where(flag.is_current())
    if wanted is None:
        return current
    if not keys:
        raise ValueError("keys are required with wanted")
    wanted_keys = wanted.select(*keys).where(all_not_null(keys)).dropDuplicates(keys)
    return current.join(wanted_keys, keys, "left_semi")
