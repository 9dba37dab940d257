"""Wide exports to long answers, and dense respondent ids.

The unpivot is narrow and drops unanswered cells in the same stage, so only
answers reach a shuffle. It is one `stack` generator per group of at most
`UNPIVOT_CHUNK` columns: each group's scan reads only its own Parquet columns (so the data is
still read once), stays under Spark's field limit for whole-stage code
generation, and runs as its own tasks, which spreads a wide export over more
cores than it has row groups.

Every export row carries its identity in the file (a hash of the file path and
the row index). A submission stored several times keeps the cells of its first
copy only: the wide rows are joined with the one-row-per-respondent key table
before the unpivot, so neither copies nor ids ever shuffle single cells, and the
copies of one uid hash to different partitions. Where no id is needed, extra
copies are removed by an anti join with the (small) set of extra rows. What a wide
row has to say is computed before it meets its id, so few bytes are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavefold import config
from wavefold.functions import expressions as X
from wavefold.operators.joins import checked_broadcast, shuffled
from wavefold.sources import tables
from wavefold.sources.store import shared_dir

UNPIVOT_CHUNK = 40
ROW_KEY = ("_file", "_row")
RESPONDENT = ("surveyed_in", "response_uid")


def with_row_key(export: DataFrame) -> DataFrame:
    """Adds the row's identity in its file: (hash of the file path, row index)."""
    return export.withColumns({
        "_file": F.xxhash64(F.col("_metadata.file_path")),
        "_row": F.col("_metadata.row_index"),
    })


def export_cells(export: DataFrame, wave: int, columns: Sequence[str] | None = None,
                 na_tokens: Sequence[str] = config.NA_TOKENS, chunk: int = UNPIVOT_CHUNK,
                 row_flags: Mapping[str, Column] | None = None, extra: DataFrame | None = None,
                 ids: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """One row per answered cell of one wave:
    (surveyed_in, response_uid, [ordinal, id], [row flags], column_code, cell).

    Cells that are null or exactly a missing-value token are dropped; nothing
    is trimmed. `row_flags` are per-row expressions over the wide row, carried
    to each of its cells. Repeated submissions keep their first copy when `ids`
    (see `respondent_ids`) or `extra` (see `extra_copies`) is given, else all copies. `carry` names
    further columns of `ids` that each cell gets; a respondent missing in `ids` is left out.
    """
    cols = list(columns) if columns is not None else tables.answer_columns(export)
    keyed = with_row_key(export)
    flags = dict(row_flags or {})
    if flags:
        keyed = keyed.withColumns(flags)
    carried = ["response_uid", *flags]
    row = ["response_uid", *ROW_KEY]
    if ids is not None:
        keyed = identified(keyed, wave, ids, carry)
        carried += ["ordinal", "id", *carry]
    elif extra is not None:
        keyed = first_copies(keyed, wave, extra)
    types = {f.name: f.dataType.simpleString() for f in export.schema.fields}
    answered = X.answered(F.col("cell"), na_tokens)
    wave_column = F.lit(wave).cast("int").alias("surveyed_in")
    if ids is not None and len(cols) > chunk:
        # Packed, so that a wide row meets its id once and takes only its answers and their columns' numbers along.
        number = {c: f"{i}S" for i, c in enumerate(cols)}
        cells, at = (F.expr(_answered_only(cols, types, na_tokens, chunk, value)) for value in (lambda c: _cell(c, types), number.get))
        packed = with_row_key(export).withColumns(flags).select(*row, *flags, cells.alias("cells"), at.alias("at"))
        long = identified(packed, wave, ids, carry).select(wave_column, *carried, "at", F.posexplode("cells").alias("_i", "cell"))
        codes = F.expr(f"array({', '.join(map(_literal, cols))})")
        return long.select("surveyed_in", *carried, codes[F.col("at")[F.col("_i")]].alias("column_code"), "cell")
    out = None
    for i in range(0, len(cols), chunk):
        part = cols[i:i + chunk]
        long = keyed.selectExpr(*[_quoted(c) for c in carried], stack_expression(part, types))
        long = long.where(answered)
        out = long if out is None else out.unionByName(long)
    return out.select(wave_column, *carried, "column_code", "cell")


def identified(keyed: DataFrame, wave: int, ids: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The wave's wide rows with ordinal, id and the columns to carry; only the first copy of a submission has them."""
    row = ["response_uid", *ROW_KEY]
    return keyed.join(shuffled(ids.where(F.col("surveyed_in") == wave).select(*row, "ordinal", "id", *carry)), row)


def first_copies(keyed: DataFrame, wave: int, extra: DataFrame) -> DataFrame:
    """The wave's wide rows without those listed in `extra` (see `extra_copies`)."""
    row = ["response_uid", *ROW_KEY]
    return keyed.join(extra.where(F.col("surveyed_in") == wave).select(*row), row, "left_anti")


def any_answered(columns: Sequence[str], na_tokens: Sequence[str] = config.NA_TOKENS) -> Column:
    """Whether a wide row answers any of the columns."""
    cells = ", ".join(f"CAST({_quoted(c)} AS STRING)" for c in columns)
    return F.exists(F.expr(f"array({cells})"), lambda cell: X.answered(cell, na_tokens))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _cell(column: str, types: Mapping[str, str]) -> str:
    return _quoted(column) if types.get(column) == "string" else f"CAST({_quoted(column)} AS STRING)"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _answered_only(columns: Sequence[str], types: Mapping[str, str], na_tokens: Sequence[str], chunk: int, value: Callable[[str], str]) -> str:
    """An array of the `value`s of those columns that a wide row answers."""
    tokens = ", ".join(map(_literal, na_tokens))
    given = [f"IF({_cell(c, types)} NOT IN ({tokens}), {value(c)}, NULL)" for c in columns]
    return f"concat({', '.join(f'array_compact(array({', '.join(given[i:i + chunk])}))' for i in range(0, len(given), chunk))})"


def stack_expression(columns: Sequence[str], types: Mapping[str, str]) -> str:
    """`stack(n, 'code', value, ...) AS (column_code, cell)` over the given columns.

    One SQL expression per group keeps plan building to a single call however
    wide the export is; values that are not strings are cast.
    """
    pairs = []
    for c in columns:
        pairs.append(f"{_literal(c)}, {_cell(c, types)}")
    return f"stack({len(columns)}, {', '.join(pairs)}) AS (column_code, cell)"


def raw_cells(exports: Mapping[int, DataFrame], exclude: Sequence[str] = (),
              na_tokens: Sequence[str] = config.NA_TOKENS,
              row_flags: Mapping[int, Mapping[str, Column]] | None = None,
              only: Mapping[int, Collection[str]] | None = None, extra: DataFrame | None = None,
              ids: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Answered cells of all waves; `extra`, `ids` and `carry` as in `export_cells`.

    `only` names the columns to read of each wave; waves without any are left out.
    `row_flags` maps a wave to per-row flag expressions; every wave gets the
    union of the flag names (false where a wave has no expression).
    """
    names = sorted({n for f in (row_flags or {}).values() for n in f})
    out = None
    for wave, export in sorted(exports.items()):
        cols = [c for c in tables.answer_columns(export) if c not in exclude and (only is None or c in only.get(wave, ()))]
        if only is not None and not cols:
            continue
        given = (row_flags or {}).get(wave, {})
        flags = {n: given.get(n, F.lit(False)) for n in names}
        cells = export_cells(export, wave, cols, na_tokens, row_flags=flags, extra=extra, ids=ids, carry=carry)
        out = cells if out is None else out.unionByName(cells)
    return out


def respondent_keys(exports: Mapping[int, DataFrame]) -> DataFrame:
    """One row per (wave, uid): submission time, the identity of its first copy and the number of `copies`.

    The aggregate keeps partial results per map task, so a uid stored many
    times is collapsed before the shuffle.
    """
    out = None
    for wave, export in sorted(exports.items()):
        keys = with_row_key(export).select(
            F.lit(wave).cast("int").alias("surveyed_in"), "response_uid", "submitted_at", *ROW_KEY)
        out = keys if out is None else out.unionByName(keys)
    agg = out.groupBy(*RESPONDENT).agg(
        F.min("submitted_at").alias("submitted_at"), F.min(F.struct(*ROW_KEY)).alias("_first"), F.count(F.lit(1)).alias("copies"))
    return agg.select(*RESPONDENT, "submitted_at", "_first._file", "_first._row", "copies")


def extra_copies(exports: Mapping[int, DataFrame], keys: DataFrame) -> DataFrame:
    """Identities of the export rows that repeat an earlier copy of their submission.

    Usually few submissions are repeated. They are counted first, and only if they are
    many does the search for their rows shuffle the exports.
    """
    shared_dir(keys.sparkSession)
    repeated = checked_broadcast(keys.where("copies > 1").select(*RESPONDENT, F.struct(*ROW_KEY).alias("_first")).checkpoint(eager=True))
    out = None
    for wave, export in sorted(exports.items()):
        rows = with_row_key(export).select(F.lit(wave).cast("int").alias("surveyed_in"), "response_uid", *ROW_KEY)
        out = rows if out is None else out.unionByName(rows)
    return out.join(repeated, list(RESPONDENT)).where(F.struct(*ROW_KEY) != F.col("_first")).drop("_first")


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds `ordinal`, each row's position from 1 among the rows of its wave (the first column of
    `order`), and `earlier`, how many rows earlier waves have.

    Rows are range partitioned on all of `order`, which splits evenly even when many
    share one timestamp, and sorted within each partition. The sorted rows are
    checkpointed to the shared checkpoint folder so that partition membership
    and row positions are fixed; each row's ordinal is then the count of its
    wave's rows in earlier partitions plus its position in its own. Only one
    row per (partition, wave) is aggregated, so ordinals never depend on how the
    files are split and no step holds a whole wave in one task.
    """
    wave = order[0]
    shared_dir(rows.sparkSession)
    ordered = (rows.repartitionByRange(*order)
               .sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    blocks = (ordered.groupBy("_part", wave)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos")))
    in_wave = Window.partitionBy(wave).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(in_wave), F.lit(0)))
    wave_sizes = blocks.groupBy(wave).agg(F.sum("_n").alias("_wave_n"))
    before = Window.orderBy(wave).rowsBetween(Window.unboundedPreceding, -1)
    wave_base = wave_sizes.select(wave, F.coalesce(F.sum("_wave_n").over(before), F.lit(0)).alias("_base"))
    blocks = blocks.join(wave_base, wave)
    # blocks has at most (partitions x waves) rows, a bound known before it is built.
    placed = ordered.join(F.broadcast(blocks), ["_part", wave])
    ordinal = F.col("_before") + (F.col("_pos") - F.col("_first_pos")) + F.lit(1)
    return placed.select(*rows.columns, ordinal.cast("bigint").alias("ordinal"), F.col("_base").cast("bigint").alias("earlier"))


def respondent_ids(keys: DataFrame) -> DataFrame:
    """Ordinal within the wave in export order (submitted_at, then response_uid), and a dense id across waves."""
    ids = numbered(keys.drop("copies"), ["surveyed_in", "submitted_at", "response_uid"])
    return ids.select(*RESPONDENT, "submitted_at", *ROW_KEY, "ordinal", (F.col("earlier") + F.col("ordinal") - 1).alias("id"))


def pivot_first_values(long: DataFrame, keys: Sequence[str], names: Sequence[str],
                       question: str = "question_index", value: str = "response") -> DataFrame:
    """One row per key, one column per name holding the greatest answer to it.

    A single aggregate replaces one join per question; taking the maximum keeps
    one row per key even when a question was answered twice.
    """
    q, v = F.col(question), F.col(value)
    return long.groupBy(*keys).agg(*[F.max(F.when(q == F.lit(n), v)).alias(n) for n in names])
